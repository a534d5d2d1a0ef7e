"""Extract English lexemes by tokenizing text, removing stop words and stemming."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from factweave.functions import stemmer
from factweave.functions.compounds import compound_tokens
from factweave.functions.text import word_tokens

# Serialize the stemmer with the task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(stemmer)

# English stop words excluded from full-text search.
ENGLISH_STOP_WORDS = frozenset("""
    a about above after again against all am an and any are as at be because been before being below
    between both but by can did do does doing don down during each few for from further had has have
    having he her here hers herself him himself his how i if in into is it its itself just me more
    most my myself no nor not now of off on once only or other our ours ourselves out over own s
    same she should so some such t than that the their theirs them themselves then there these they
    this those through to too under until up very was we were what when where which while who whom
    why will with you your yours yourself yourselves
    """.split())

TOKENIZERS = {"words": word_tokens, "compounds": compound_tokens}

_CACHED_WORDS = 1 << 18


@dataclass(frozen=True)
class Analyzer:
    """Converts text and queries to lexemes. ``tokenizer`` must be a key of ``TOKENIZERS``."""

    stop_words: frozenset[str] = ENGLISH_STOP_WORDS
    tokenizer: str = "words"

    def __post_init__(self) -> None:
        if self.tokenizer not in TOKENIZERS:
            raise ValueError(
                f"the tokenizers are {sorted(TOKENIZERS)}, not {self.tokenizer!r}"
            )

    @classmethod
    def from_settings(cls, settings: dict) -> "Analyzer":
        return cls(frozenset(settings["stop_words"]), settings["tokenizer"])

    def settings(self) -> dict:
        """Return the analyzer's settings as a serializable dict to store with an index."""
        return {"stop_words": sorted(self.stop_words), "tokenizer": self.tokenizer}

    def tokens(self, text: Column | str) -> Column:
        """Return the tokens of ``text`` in order, or an empty array for null input."""
        return TOKENIZERS[self.tokenizer](text)

    def lexeme_rule(self) -> Callable[[str], str | None]:
        """Return a function that maps stop words to None, stems words and keeps other tokens."""
        stop_words = self.stop_words

        def to_lexeme(token: str) -> str | None:
            if token in stop_words:
                return None
            return stemmer.stem(token) if token.replace("-", "").isalpha() else token

        return to_lexeme

    def lexemes(self, text: Column | str) -> Column:
        """Return the lexemes of ``text`` in order, including duplicates."""
        return self.stem_tokens(self.tokens(text))

    def stem_tokens(self, tokens: Column) -> Column:
        """Convert a non-null array of tokens to lexemes.

        Joining tokens to a stemmed vocabulary would shuffle the corpus twice. Instead, each Arrow
        batch is dictionary-encoded, and a per-task cache avoids stemming the same word again.
        """
        to_lexeme = self.lexeme_rule()

        def stem_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            to_lexeme_cached = lru_cache(_CACHED_WORDS)(to_lexeme)
            for batch in batches:
                encoded = batch.flatten().dictionary_encode()
                stems = pa.array(
                    map(to_lexeme_cached, encoded.dictionary.to_pylist()), pa.string()
                )
                lexemes = stems.take(encoded.indices)
                valid_cumsum = np.append(
                    0, lexemes.is_valid().to_numpy(zero_copy_only=False).cumsum()
                )
                offsets = batch.offsets.to_numpy()
                yield pa.ListArray.from_arrays(
                    valid_cumsum[offsets - offsets[0]], lexemes.drop_null()
                )

        # Marked nondeterministic only to stop the optimizer from duplicating the UDF in filters.
        return arrow_udf(stem_tokens, "array<string>").asNondeterministic()(tokens)


def common_prefix(lexeme: str) -> str:
    """Return a prefix shared by all words that stem to ``lexeme``.

    Stemming strips a suffix and then changes at most the last two letters, never the first letter.
    """
    return lexeme[: max(1, len(lexeme) - 2)]
