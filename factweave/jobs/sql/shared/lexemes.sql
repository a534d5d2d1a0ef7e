tokens AS (
    SELECT * EXCLUDE (text), unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS token
    FROM texts WHERE field <> 'type'
),
-- The Porter2 stemmer, one step per table. r1 and r2 count the letters before its two regions.
marked AS (
    SELECT DISTINCT token, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM tokens WHERE token NOT IN (FROM stop_words)
),
regions AS (
    SELECT *,
        length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
        r1 + length(regexp_extract(w[r1 + 1:], '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2,
        '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$' AS short_ending
    FROM marked
),
step_1a AS MATERIALIZED (
    SELECT * REPLACE (CASE
        WHEN regexp_matches(w, 'sses$|..ie[ds]$') THEN left(w, -2)
        WHEN regexp_matches(w, 'ie[ds]$|[aeiouy].*[^us]s$') THEN left(w, -1)
        ELSE w END AS w)
    FROM regions
),
step_1b AS MATERIALIZED (
    SELECT * EXCLUDE (base) REPLACE (CASE
        WHEN regexp_matches(w, 'eed(ly)?$') THEN if(length(base) > r1, base || 'e', w)
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(base, -1)
        WHEN length(base) = r1 AND regexp_matches(base, short_ending) THEN base || 'e'
        ELSE base END AS w)
    FROM (SELECT *, w AS singular, regexp_replace(w, '(ed|ing)(ly)?$', '') AS base FROM step_1a)
),
step_1c AS MATERIALIZED (
    SELECT * REPLACE (regexp_replace(w, '(.[^aeiouy])[yY]$', '\1i') AS w) FROM step_1b
),
step_2 AS MATERIALIZED (
    SELECT * EXCLUDE (rules, ending) REPLACE (if(
        ending <> '' AND length(w) - length(ending) >= r1 AND CASE ending
            WHEN 'ogi' THEN w LIKE '%logi'
            WHEN 'li' THEN regexp_matches(w, '[cdeghkmnrt]li$')
            ELSE true END,
        left(w, -length(ending)) || rules[ending], w) AS w)
    FROM (
        SELECT *, MAP {
            'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'abli': 'able', 'entli': 'ent',
            'izer': 'ize', 'ization': 'ize', 'ational': 'ate', 'ation': 'ate', 'ator': 'ate',
            'alism': 'al', 'aliti': 'al', 'alli': 'al', 'fulness': 'ful', 'ousli': 'ous',
            'ousness': 'ous', 'iveness': 'ive', 'iviti': 'ive', 'biliti': 'ble', 'bli': 'ble',
            'ogi': 'og', 'fulli': 'ful', 'lessli': 'less', 'li': ''
        } AS rules,
            regexp_extract(w, '(' || array_to_string(map_keys(rules), '|') || ')$') AS ending
        FROM step_1c
    )
),
step_3 AS MATERIALIZED (
    SELECT * EXCLUDE (rules, ending) REPLACE (if(
        ending <> '' AND length(w) - length(ending) >= if(ending = 'ative', r2, r1),
        left(w, -length(ending)) || rules[ending], w) AS w)
    FROM (
        SELECT *, MAP {
            'tional': 'tion', 'ational': 'ate', 'alize': 'al', 'icate': 'ic', 'iciti': 'ic',
            'ical': 'ic', 'ful': '', 'ness': '', 'ative': ''
        } AS rules,
            regexp_extract(w, '(' || array_to_string(map_keys(rules), '|') || ')$') AS ending
        FROM step_2
    )
),
step_4 AS MATERIALIZED (
    SELECT * REPLACE (if(length(base) >= r2, base, w) AS w)
    FROM (
        SELECT *, regexp_replace(
            w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize'
            || '|([st])ion)$', '\1'
        ) AS base
        FROM step_3
    )
),
stems AS (
    SELECT token, coalesce(
        MAP {
            'skis': 'ski', 'skies': 'sky', 'dying': 'die', 'lying': 'lie', 'tying': 'tie',
            'idly': 'idl', 'gently': 'gentl', 'ugly': 'ugli', 'early': 'earli', 'only': 'onli',
            'singly': 'singl'
        }[token],
        CASE
            WHEN length(token) <= 2 OR regexp_matches(token, '\pN') THEN token
            WHEN token IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN token
            WHEN singular IN (
                'inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed'
            ) THEN singular
            WHEN (regexp_matches(w, '(e|ll)$') AND length(w) > r2) OR (
                w LIKE '%e' AND length(w) > r1 AND NOT regexp_matches(left(w, -1), short_ending)
            ) THEN replace(left(w, -1), 'Y', 'y')
            ELSE replace(w, 'Y', 'y') END
    ) AS lexeme
    FROM step_4
),
lexemes AS MATERIALIZED (FROM tokens JOIN stems USING (token)),
postings AS (SELECT DISTINCT * EXCLUDE (token) FROM lexemes)
