"""Term extraction and the built-in labelling functions ("voters") for toxicity.

A term is the hash of a word, of a word's stem, or of the name of a pattern that the text matches.
Every voter, whether lexicon or pattern, is a set of terms and flags texts containing any of them.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctual.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    group_indices,
    to_struct_array,
)
from punctual.llm.words import Words, hash_spans

# Common abusive words in English, German, French and Spanish.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers dumbass jerk dimwit",
    "contempt": "stupid pathetic worthless disgusting despicable brainless",
    "dehumanising": "scum scumbag vermin subhuman filth lowlife",
    "profanity": "fuck fucking fucker shit bullshit asshole bitch bastard",
    "german": "arschloch vollidiot dummkopf abschaum wichser mistkerl scheiße",
    "french": "connard connasse salope abruti crétin enculé ordure merde",
    "spanish": "idiota imbécil gilipollas estúpido pendejo cabrón escoria mierda",
}
# Regexes for abusive phrases, matched against lower-cased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|stupid|dumb|ugly)",
    "threat": r"\bi(?:'ll| will| am going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"\b(?:kill yourself|drop dead|go to hell|hope you die)\b",
    "dismissal": r"\b(?:shut up|piss off|screw you|nobody likes you)\b",
    "masked_abuse": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|id[1!][o0]t|m0r[o0]n)",
}

# Byte lengths of the prefixes used as stems, to match a word's inflections and compounds.
_STEM_BYTES = (4, 6)
# Minimum relative frequency of a stem within a text, as harmless and abusive words share stems.
_STEM_SHARE = 0.003
_FAMILY_WORDS = 5
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
_PUNCTUATION_AS_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


def word_terms(words: Iterable[str]) -> np.ndarray:
    """Hash the lower-cased words into a sorted array of distinct terms."""
    data, offsets = flatten_bytes(pc.utf8_lower(pa.array(words, pa.string())))
    return np.unique(hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64))


def _pattern_term(name: str) -> np.ndarray:
    return word_terms([f"<{name}>"])


def built_in_voters() -> dict[str, np.ndarray]:
    lexicons = {name: word_terms(words.split()) for name, words in LEXICONS.items()}
    return lexicons | {name: _pattern_term(name) for name in PATTERNS}


def _split_without_punctuation(lowercased: pa.Array) -> Words:
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(lowercased, _WIDE_PUNCTUATION, " ")
    )
    return Words.of(to_binary_array(_PUNCTUATION_AS_SPACE.take(data), offsets))


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all terms and their row indices. Words are matched ignoring case and punctuation.

    Words are deduplicated per row. A frequent stem is emitted once per distinct word that has it.
    """
    lowercased = pc.utf8_lower(texts)
    words = _split_without_punctuation(lowercased)
    word_rows = group_indices(words.counts)
    is_first = np.zeros(len(word_rows), bool)
    is_first[
        np.unique(words.hashes.view(np.int64) + word_rows, return_index=True)[1]
    ] = True
    terms = [words.hashes[is_first].view(np.int64)]
    rows = [word_rows[is_first]]
    min_counts = np.maximum(2, _STEM_SHARE * words.counts)
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_length)
        starts = words.starts[long_words]
        stem_rows = word_rows[long_words]
        # Invert the hash so that a stem doesn't collide with a whole word of the same spelling.
        stems = ~hash_spans(words.data, starts, starts + stem_length).view(np.int64)
        _, inverse, stem_counts = np.unique(
            stems + stem_rows, return_inverse=True, return_counts=True
        )
        keep_mask = is_first[long_words] & (
            stem_counts[inverse] >= min_counts[stem_rows]
        )
        terms.append(stems[keep_mask])
        rows.append(stem_rows[keep_mask])
    for name, pattern in PATTERNS.items():
        rows.append(np.flatnonzero(pc.match_substring_regex(lowercased, pattern)))
        terms.append(np.repeat(_pattern_term(name), len(rows[-1])))
    return np.concatenate(terms), np.concatenate(rows)


def term_lists(texts: pa.Array) -> pa.ListArray:
    terms, rows = extract_terms(texts)
    terms_by_row = terms[np.argsort(rows, kind="stable")]
    return to_list_array(
        terms_by_row, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    )


def families(texts: pa.Array) -> pa.Array:
    """Fingerprint each text by its maximum shingle hash, which near-duplicates usually share."""
    shingles, offsets = _split_without_punctuation(pc.utf8_lower(texts)).shingles(
        _FAMILY_WORDS
    )
    max_hashes = np.zeros(len(texts), np.uint64)
    np.maximum.at(max_hashes, group_indices(np.diff(offsets)), shingles)
    return pa.array(max_hashes.view(np.int64))
