"""Lexicon and regex voters (labelling functions) for toxicity, and the term matching they use.

A term is a lowercase word, a stem (word prefix) followed by ``*``, or a stem followed by ``+``.
A ``+`` term only matches if the stem occurs repeatedly in the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.arrays import count_pairs
from ordermill.llm.words import PUNCTUATION_TOKENIZER, TokenizedTexts

#: Stem lengths for each marker.
_STEM_LENGTHS = {"*": (4, 5, 6, 7), "+": (5, 7)}

#: A ``+`` stem must occur at least twice, and on average at least once per this many words.
_WORDS_PER_RETURN = 200

#: Latin-1, general and CJK punctuation, and pictographs.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)


@dataclass(frozen=True)
class Voter:
    """A rule that fires on at least ``min_terms`` distinct ``terms`` or a ``pattern`` match (RE2).

    When it fires, it votes toxic, or non-toxic if ``toxic`` is false.
    """

    name: str
    terms: tuple[str, ...] = ()
    min_terms: int = 1
    pattern: str | None = None
    toxic: bool = True


def _make_lexicon_voter(name: str, terms: str, **options) -> Voter:
    return Voter(name, tuple(terms.split()), **options)


_NAME_CALLING = (
    "idiot* moron* imbecil* cretin* loser* jerk fool clown scum scumbag* dumbass"
)
_BELITTLING = "stupid* dumb pathetic worthless useless brainless incompetent"
_DISGUST = "disgust* trash garbage filth* vile repulsive vermin"

#: Voters for common English abuse, plus two non-toxic signals. Other languages use mined voters.
STANDARD_VOTERS = (
    _make_lexicon_voter("name_calling", _NAME_CALLING),
    _make_lexicon_voter("belittling", _BELITTLING),
    _make_lexicon_voter("disgust", _DISGUST),
    _make_lexicon_voter("profanity", "fuck* shit* bitch* asshole* bastard*"),
    _make_lexicon_voter(
        "piled_abuse", f"{_NAME_CALLING} {_BELITTLING} {_DISGUST}", min_terms=2
    ),
    Voter(
        "insult",
        pattern=r"(?i)\byou(.re| are)? (such )?(an? )?(idiot|moron|loser|stupid)",
    ),
    Voter("threat", pattern=r"(?i)\b(kill|hurt|beat|destroy) (you|yourself)\b"),
    Voter("dismissal", pattern=r"(?i)\b(shut up|go to hell|get lost|drop dead)\b"),
    Voter(
        "masked_profanity",
        pattern=r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    ),
    Voter("shouting", pattern=r"([A-Z]{3,}[!,]* ){3}[A-Z]{3,}!"),
    _make_lexicon_voter(
        "courtesy", "please thank* kindly welcome grateful sincerely", toxic=False
    ),
    Voter(
        "formal_notice",
        pattern=r"(?i)\b(licensed under|all rights reserved)\b",
        toxic=False,
    ),
)


class Terms:
    """A term index for a chunk of texts. Stems are extracted only once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
        words = TokenizedTexts(normalized, PUNCTUATION_TOKENIZER)
        self._owners = words.owners()
        self._lengths = words.counts
        self._codes, vocabulary = words.encoded()
        full_words = vocabulary.cast(pa.string())
        self._forms = [full_words] + [
            _extract_stems(full_words, length, marker)
            for marker, lengths in _STEM_LENGTHS.items()
            for length in lengths
        ]

    def vocabulary(self) -> pa.Array:
        """Return the distinct candidate terms (words and stems) of the texts."""
        return pa.concat_arrays(self._forms).drop_null().unique()

    def find(self, terms: pa.Array | Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, term index) matches as two arrays."""
        query_terms = pa.array(terms, pa.string())
        term_ids = (
            pc.index_in(pa.concat_arrays(self._forms), query_terms)
            .fill_null(-1)
            .to_numpy()
        )
        term_ids = term_ids.reshape(len(self._forms), len(self._forms[0])).T
        match_positions = np.flatnonzero((term_ids >= 0).any(axis=1)[self._codes])
        matches = term_ids[self._codes[match_positions]]
        match_text_ids = self._owners[match_positions][np.nonzero(matches >= 0)[0]]
        text_ids, term_ids, counts = count_pairs(match_text_ids, matches[matches >= 0])
        must_repeat = pc.ends_with(query_terms, "+").to_numpy(zero_copy_only=False)[
            term_ids
        ]
        is_match = ~must_repeat | (
            counts >= np.maximum(self._lengths[text_ids] / _WORDS_PER_RETURN, 2)
        )
        return text_ids[is_match], term_ids[is_match]

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a boolean matrix of which voters (columns) fire on which texts (rows)."""
        terms = sorted({term for voter in voters for term in voter.terms})
        text_ids, term_ids = self.find(terms)
        fired = np.zeros((len(self.texts), len(voters)), bool)
        for column, voter in zip(fired.T, voters, strict=True):
            in_lexicon = np.isin(terms, voter.terms)[term_ids]
            column |= (
                np.bincount(text_ids[in_lexicon], minlength=len(column))
                >= voter.min_terms
            )
            if voter.pattern:
                matched = pc.match_substring_regex(self.texts, voter.pattern).fill_null(
                    False
                )
                column |= matched.to_numpy(zero_copy_only=False)
        return fired


def _extract_stems(words: pa.Array, length: int, marker: str) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), marker, ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
