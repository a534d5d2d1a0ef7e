WITH RECURSIVE {{stored}}, {{reachable}}
SELECT name, min(there.dst) AS cycle_group, count(*) AS n_members
FROM reachable there
JOIN reachable back ON back.src = there.dst AND back.dst = there.src
JOIN entities ON id = there.src
GROUP BY ALL
