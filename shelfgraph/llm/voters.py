"""Noisy labelling functions (voters) for toxic text. The label model learns the accuracy of each."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfgraph.llm.copies import sketch

# Common abusive words by theme and language.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron morons stupid",
    "contempt": "lowlife loser losers pathetic scum scumbag trash vermin worthless",
    "disgust": "despicable disgusting filth filthy repulsive revolting ugly vile",
    "ridicule": "buffoon clown clowns creep fool freak jerk laughingstock weirdo",
    "profanity": "asshole bastard bitch bullshit crap fuck fucker fucking shit wanker",
    "german": "abschaum arschloch depp drecksack dummkopf mistkerl schwachkopf trottel vollidiot",
    "french": "abruti connard connasse crétin débile imbécile merde ordure salaud",
    "spanish": "asqueroso cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}

# Abusive phrases and writing styles, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:dumb|idiot|loser|moron|stupid|useless)",
    "dismissal": r"(?i)\b(?:drop dead|get lost|go to hell|nobody likes you|screw you|shut up)\b",
    "threat": r"(?i)\b(?:(?:beat|destroy|hate|hurt|kill) you|kill yourself|you (?:should|will) die)\b",
    "masked_swearing": r"(?i)\b(?:b[*!1]tch|f[*#@]{1,2}c?k|id[1!]ot|idi0t|sh[*!1]t|stup[1!]d)",
    "shouting": r"(?:[A-Z]{3,}[!,.]* ){3}",
    "exclaiming": r"[!?]{3}",
}

_WORD = re.compile(r"\w+")


def _hash_words(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, map(str.encode, words)), np.uint32)


def _distinct_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0].view(np.int32)


def distinct_word_hashes(words: Iterable[str]) -> np.ndarray:
    """Return the distinct 32-bit hashes of ``words``."""
    return _distinct_hashes(_hash_words(words))


def find_vocabulary_matches(
    word_lists: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each word found in ``vocabulary``."""
    positions = pc.index_in(word_lists.flatten(), pa.array(vocabulary, pa.int32()))
    row_ends = np.cumsum(pc.list_value_length(word_lists))
    return (
        row_ends.searchsorted(np.flatnonzero(positions.is_valid()), side="right"),
        positions.drop_null().to_numpy(),
    )


@dataclass(frozen=True)
class Voters:
    """Named lexicons of space-separated lowercase words, and named regex patterns."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Extract each text's distinct lowercase word hashes (``words``), ``votes`` bitmask and ``sketch``."""
        hash_lists, sketches = [], []
        for text in texts:
            word_hashes = _hash_words(_WORD.findall(text.as_py().lower()))
            hash_lists.append(_distinct_hashes(word_hashes))
            sketches.append(sketch(word_hashes))
        words = pa.array(hash_lists, pa.list_(pa.int32()))
        votes = np.zeros(len(texts), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values()):
            votes[
                find_vocabulary_matches(words, distinct_word_hashes(lexicon.split()))[0]
            ] |= (1 << bit)
        for bit, pattern in enumerate(self.patterns.values(), start=len(self.lexicons)):
            votes[np.asarray(pc.match_substring_regex(texts, pattern))] |= 1 << bit
        fields = [words, pa.array(votes), pa.array(sketches, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(fields, ["words", "votes", "sketch"])
