"""Heuristic labeling functions for toxicity. Each one either votes for its fixed label or abstains."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitemill.llm.words import Words

Lexicons = Mapping[str, Sequence[str]]

# Abusive English terms by category. A trailing * matches any word with that prefix.
LEXICONS = {
    "insults": "dimwit* dumbass* halfwit* idiot* imbecil* jerk loser losers moron* nitwit* stupid".split(),
    "contempt": "despicable disgusting loathsome pathetic repulsive vile worthless".split(),
    "dehumanizing": "degenerates filth lowlife* scum scumbag* subhuman* vermin".split(),
    "profanity": "asshole* bastard* bitch* bullshit* dickhead* fuck* motherfuck* shit shitty".split(),
}

# Phrases that attack the reader, as RE2 patterns.
PATTERNS = {
    "name calling": (
        r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|clown|trash|disgrace)\b"
    ),
    "threats": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|beat) you|kill yourself|hope you die|go to hell)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#1!]t|b[*#1!]tch|a[*$]{2}hole)",
}

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_DENSE_SHARE, _SPARSE_SHARE = 0.01, 0.002
_PRIOR_ACCURACY = 0.95


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens in any script. The texts must be valid UTF-8."""
    return Words.between_punctuation(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " "))
    )


@dataclass(frozen=True)
class Evidence:
    """Labeling function results for a batch of texts.

    For each text, `hits` has a match count per lexicon followed by the count of words matching any
    lexicon, and `votes` flags the labeling functions that voted.
    """

    words: Words
    hits: np.ndarray
    votes: np.ndarray


class LabelingFunctions:
    """One labeling function per lexicon and per pattern, plus five based on total lexicon hits.

    The functions that vote clean rely only on lexicon hits, so they abstain when a pattern matches.
    """

    def __init__(self, lexicons: Lexicons, patterns: Mapping[str, str]):
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        toxic_names = [*lexicons, *patterns, "repeated abuse", "dense abuse"]
        clean_names = ["no abuse", "one slip at most", "sparse abuse"]
        self.names = toxic_names + clean_names
        self.says_toxic = np.arange(len(self.names)) < len(toxic_names)
        lexicon_votes = [
            [name, "repeated abuse", "dense abuse"]
            for name, terms in lexicons.items()
            if terms
        ]
        self._typical_votes = [
            *lexicon_votes,
            *([name] for name in patterns),
            clean_names,
        ]
        # Lookup tables keyed by prefix length (0 for exact matches), mapping each term to a bitmask of its lexicons.
        tables = defaultdict(lambda: defaultdict(int))
        for i, terms in enumerate(lexicons.values()):
            for term in terms:
                tables[len(term) - 1 if term.endswith("*") else 0][
                    term.removesuffix("*")
                ] |= (1 << i)
        self._tables = {
            length: (pa.array(list(masks)), np.array([*masks.values(), 0]))
            for length, masks in tables.items()
        }

    def prior(self) -> tuple[np.ndarray, np.ndarray]:
        """Return typical vote vectors for the labeling functions and the prior probability that each is toxic."""
        votes = np.array(
            [np.isin(self.names, active_names) for active_names in self._typical_votes]
        )
        return votes, np.where(
            votes[:, self.says_toxic].any(axis=1), _PRIOR_ACCURACY, 0
        )

    def consult(self, texts: pa.Array) -> Evidence:
        words = tokenize_words(texts)
        hits = self._hits(words)
        total_hits = hits[:, -1]
        matches = [
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in self.patterns.values()
        ]
        is_unmatched = ~np.any(matches, axis=0)
        votes = [
            *(hits[:, :-1] > 0).T,
            *matches,
            total_hits > 1,
            (total_hits > 1) & (total_hits >= _DENSE_SHARE * words.sizes),
            is_unmatched & (total_hits == 0),
            is_unmatched & (total_hits <= 1),
            is_unmatched & (total_hits <= _SPARSE_SHARE * words.sizes),
        ]
        return Evidence(words, hits, np.column_stack(votes))

    def _hits(self, words: Words) -> np.ndarray:
        word_masks = np.zeros(len(words.distinct), np.int64)
        for length, (terms, masks) in self._tables.items():
            prefixes = (
                pc.utf8_slice_codeunits(words.distinct, 0, length)
                if length
                else words.distinct
            )
            word_masks |= masks[pc.index_in(prefixes, terms).fill_null(-1).to_numpy()]
        hit_positions = np.flatnonzero((word_masks > 0)[words.codes])
        hit_rows = np.searchsorted(np.cumsum(words.sizes), hit_positions, side="right")
        masks = word_masks[words.codes[hit_positions]]
        rows_by_lexicon = [
            hit_rows[masks >> i & 1 == 1] for i in range(len(self.lexicons))
        ]
        return np.column_stack(
            [
                np.bincount(rows, minlength=len(words.sizes))
                for rows in [*rows_by_lexicon, hit_rows]
            ]
        )
