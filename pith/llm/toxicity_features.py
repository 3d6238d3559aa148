"""Dense features for toxicity classification, each computed over the full text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pith.llm.lexicon import Lexicon, normalize_words, deobfuscate
from pith.llm.words import Words

# Common abusive English terms by category. Each category's weight is learned from the labels.
SEED_LEXICONS = {
    "insult": "coward creep disgusting dumb fool freak idiot imbecile jerk liar loser moron "
    "pathetic scum stupid ugly useless worthless",
    "profanity": "ass asshole bastard bitch bullshit crap damn dick fuck fucking piss shit",
    "threat": "beat choke destroy die hurt kill murder punch shoot stab strangle",
}
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = "u you you're your yours yourself toi ton tu votre vous dein deine dich dir du euch tú tus usted"

_PROXIMITY_WINDOW_WORDS = 5
_REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = r"[a-z][0-9!$@*#._]+[a-z]"


class TextFeatures:
    """Feature extractor for a batch of texts. All features are 0 for a text with no words."""

    def __init__(self, texts: pa.Array):
        self._words = Words.of(texts)
        self._owners = self._words.owners()
        self._bare = normalize_words(self._words.vocabulary)
        self._plain = deobfuscate(self._bare)
        self._addresses = self._places(_is_in(self._bare, SECOND_PERSON.split()))
        self._fixed = self._seed_features() | self._style_features()

    def by_name(self, lexicon: Lexicon) -> dict[str, np.ndarray]:
        """Return all features keyed by name, using ``lexicon`` for the learned features."""
        strengths = lexicon.strengths(self._plain)
        hits = self._places(strengths > 0)
        return self._fixed | {
            "learned_density": self._rate(hits),
            "learned_hits": np.bincount(
                self._owners[hits], minlength=len(self._words.counts)
            ),
            "learned_strength": self._highest(hits, strengths[self._words.codes[hits]]),
            "learned_proximity": self._proximity(hits),
        }

    def matrix(self, lexicon: Lexicon) -> np.ndarray:
        """Return the ``by_name`` features as a matrix with one row per text."""
        return np.column_stack(list(self.by_name(lexicon).values()))

    def _seed_features(self) -> dict[str, np.ndarray]:
        hits = {
            category: self._places(
                _is_in(self._plain, [w + s for w in words.split() for s in ("", "s")])
            )
            for category, words in SEED_LEXICONS.items()
        }
        return {
            f"{category}_density": self._rate(positions)
            for category, positions in hits.items()
        } | {
            "second_person_rate": self._rate(self._addresses),
            "seed_proximity": self._proximity(np.concatenate(list(hits.values()))),
        }

    def _style_features(self) -> dict[str, np.ndarray]:
        raw_words = self._words.vocabulary
        normalized = self._bare
        n_letters = pc.utf8_length(normalized).to_numpy()
        masks = {
            "capitals_rate": _to_numpy_mask(pc.utf8_is_upper(raw_words))
            & (n_letters > 1),
            "exclamation_rate": _to_numpy_mask(pc.ends_with(raw_words, "!")),
            "question_rate": _to_numpy_mask(pc.ends_with(raw_words, "?")),
            "heavy_punctuation_rate": pc.utf8_length(raw_words).to_numpy() - n_letters
            > 1,
            "disguised_rate": _to_numpy_mask(
                pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
            ),
            "stretched_rate": _to_numpy_mask(
                pc.match_substring_regex(normalized, _REPEATED_LETTER_PATTERN)
            ),
        }
        return {name: self._rate(self._places(mask)) for name, mask in masks.items()}

    def _places(self, mask: np.ndarray) -> np.ndarray:
        """Return the positions of the words whose vocabulary entry is selected by ``mask``."""
        return np.flatnonzero(mask[self._words.codes])

    def _rate(self, positions: np.ndarray) -> np.ndarray:
        counts = self._words.counts
        return np.bincount(self._owners[positions], minlength=len(counts)) / np.maximum(
            counts, 1
        )

    def _highest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_per_text = np.zeros(len(self._words.counts))
        np.maximum.at(max_per_text, self._owners[positions], values)
        return max_per_text

    def _proximity(self, positions: np.ndarray) -> np.ndarray:
        """Return each text's inverse minimum distance from ``positions`` to a second-person pronoun.

        The result is 0 if no pronoun falls within the proximity window.
        """
        inverse_distances = np.zeros(len(positions))
        for distance in range(_PROXIMITY_WINDOW_WORDS, 0, -1):
            for neighbours in (positions - distance, positions + distance):
                matches = np.flatnonzero(np.isin(neighbours, self._addresses))
                same_text = (
                    self._owners[neighbours[matches]]
                    == self._owners[positions[matches]]
                )
                inverse_distances[matches[same_text]] = 1 / distance
        return self._highest(positions, inverse_distances)


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _is_in(vocabulary: pa.Array, terms: list[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(vocabulary, pa.array(terms)))
