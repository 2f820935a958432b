"""Normalise leetspeak, inserted spacing and repeated characters with a noisy channel model.

Each observed character has a few candidate decodings, each with a channel cost. Viterbi finds the
path through this lattice with the lowest combined channel and character model cost. Unambiguous
text decodes to itself. A lattice also spans any spaces that may split a word.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np

from tallyvault.llm.char_model import BOUNDARY, ORDER, SYMBOLS, symbol_of

# Maps each look-alike character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SPACERS = " .-_*~\N{ZERO WIDTH SPACE}\N{SOFT HYPHEN}"

# Channel costs in nats. Within a word, a look-alike is more often a substitution than a literal.
# Double letters and hyphens are common in normal text, so deleting them costs more than deleting
# a third repeat or a separator between single letters.
LOOKALIKE_COST = 1.0
LITERAL_COST = 3.0
DOUBLING_COST = 5.0
ELONGATION_COST = 0.5
SPLIT_COST = 5.0
SPACING_COST = 0.5

_LETTER = r"[^\W\d_]"
_LOOKALIKE = f"[{re.escape(''.join(LOOKALIKES))}]"
_GLYPH = f"(?:{_LETTER}|[0-9!$@])"
_NEXT_SINGLE = re.compile(rf" +{_GLYPH}(?![^\W_])")
# A run of spaced-out characters cannot start mid-word, e.g. after the "it'" of "it's".
_SPACED_OUT = re.compile(
    rf"(?<![^\W_]){_GLYPH}(?= )(?<!\w['’].)(?:{_NEXT_SINGLE.pattern}){{2,}}"
)
_AMBIGUOUS = re.compile(rf"{_LOOKALIKE}|[{re.escape(SPACERS)}]|(.)\1\1")
_FRAGMENT = re.compile("( *)([^ ]+)")
_DOUBLE = re.compile(r"(.)\1")
_SENTENCE_MARKS = ".,;:!?*|\"')"

_WORD_CACHE_SIZE = 1 << 17
_MAX_CACHED_WORD_CHARS = 40
_GAPS_PER_BATCH = 1 << 14

# Sentinel for a space that may split a word. It cannot occur in lower-cased text.
_SPLIT_MARKER = "S"

# Symbol lookup tables for ASCII and the four non-ASCII classes: literal, and per look-alike choice.
_ASCII = 128
_CHARS = [chr(code) for code in range(_ASCII + 4)]
_LITERAL_SYMBOLS = np.array([symbol_of(char) for char in _CHARS], np.int8)
_DEOBFUSCATED_SYMBOLS = [
    np.array(
        [symbol_of(LOOKALIKES.get(char, char)[: choice + 1][-1]) for char in _CHARS],
        np.int8,
    )
    for choice in range(max(map(len, LOOKALIKES.values())))
]

Candidates = list[tuple[str, float]]


def build_lattice(text: str) -> Iterator[Candidates]:
    """Yield each character's candidate decodings and channel costs; "" denotes a deletion."""
    padded = f"  {text}  "
    for pos, char in enumerate(text, start=2):
        is_third_repeat = char == padded[pos - 1] == padded[pos - 2]
        letters = "" if is_third_repeat else LOOKALIKES.get(char, "")
        candidates = [(char, LITERAL_COST if letters else 0.0)]
        candidates += [(letter, LOOKALIKE_COST) for letter in letters]
        if char == padded[pos - 1]:
            is_elongation = (
                is_third_repeat or char == padded[pos + 1] or char in SPACERS
            )
            candidates.append(("", ELONGATION_COST if is_elongation else DOUBLING_COST))
        elif char in SPACERS:
            is_spacing = padded[pos - 2] in SPACERS and (
                char != " " or _NEXT_SINGLE.match(padded, pos)
            )
            candidates.append(("", SPACING_COST if is_spacing else SPLIT_COST))
        yield candidates


def viterbi_decode(text: str, costs: memoryview) -> str:
    """Return the lowest-cost decoding of a text span delimited by word boundaries."""
    n_contexts = SYMBOLS ** (ORDER - 1)
    paths = {BOUNDARY: (0.0, None)}
    for candidates in build_lattice(text):
        next_paths = {}
        for char, channel_cost in candidates:
            symbol = symbol_of(char) if char else None
            for context, (cost, backpointer) in paths.items():
                cost += channel_cost
                if char:
                    ngram = context * SYMBOLS + symbol
                    cost += costs[ngram]
                    context = BOUNDARY if symbol == BOUNDARY else ngram % n_contexts
                if context not in next_paths or cost < next_paths[context][0]:
                    next_paths[context] = (cost, (backpointer, char))
        paths = next_paths
    best = min(
        paths,
        key=lambda context: paths[context][0] + costs[context * SYMBOLS + BOUNDARY],
    )
    backpointer, reversed_chars = paths[best][1], []
    while backpointer:
        backpointer, char = backpointer
        reversed_chars.append(char)
    return "".join(reversed(reversed_chars))


def _mark_splits(text: str, model: np.ndarray) -> str:
    """Replace spaces with ``_SPLIT_MARKER`` where the model favours merging the adjacent tokens."""
    padding = "\n" * ORDER
    codes = np.frombuffer(f"{padding}{text}{padding}".encode("utf-32-le"), "<i4").copy()
    positions = np.flatnonzero(codes != ord(" "))
    char_ids = np.minimum(codes, codes & 3 | _ASCII)[positions]
    after_space = np.append(False, positions[1:] - positions[:-1] > 1)
    gaps = np.flatnonzero(after_space)
    offsets = np.arange(1 - ORDER, ORDER - 1)[:, None]
    for start in range(0, len(gaps), _GAPS_PER_BATCH):
        batch = gaps[start : start + _GAPS_PER_BATCH]
        chars = char_ids[batch + offsets]
        variants, gap_indices = [previous := _LITERAL_SYMBOLS[chars]], [batch]
        for symbols in _DEOBFUSCATED_SYMBOLS:
            differs = ((variant := symbols[chars]) != previous).any(axis=0)
            if not differs.any():
                break
            variants.append(variant[:, differs])
            gap_indices.append(batch[differs])
            previous = variant
        gap_indices = np.concatenate(gap_indices)
        for gap in gap_indices[
            _should_merge_gaps(
                np.hstack(variants), after_space[gap_indices + offsets], model
            )
        ].tolist():
            codes[positions[gap - 1] + 1 : positions[gap]] = ord(_SPLIT_MARKER)
    return codes[ORDER:-ORDER].tobytes().decode("utf-32-le")


def _should_merge_gaps(
    symbols: np.ndarray, after_space: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return a mask of gaps whose removal lowers the total cost, with nearby gaps kept or removed.

    Each column of ``symbols`` holds one n-gram context on either side of a gap. ``after_space``
    marks the symbols that follow a space.
    """
    context_len = ORDER - 1
    n_contexts = SYMBOLS ** (ORDER - 1)
    powers = SYMBOLS ** np.arange(context_len - 1, -1, -1)
    is_break = after_space[1:] | (symbols[1:] == BOUNDARY) | (symbols[:-1] == BOUNDARY)
    is_spacing = is_break[context_len - 2] & is_break[context_len]

    def build_length_mask(
        symbols_from_gap: np.ndarray, is_token_end: np.ndarray
    ) -> np.ndarray:
        is_valid = np.logical_and.accumulate(symbols_from_gap != BOUNDARY)
        is_valid[:-1] &= is_token_end
        return is_valid

    left_mask = build_length_mask(
        symbols[context_len - 1 :: -1], is_break[context_len - 2 :: -1]
    )
    left_idx, right_idx, gap_idx = np.nonzero(
        left_mask[:, None]
        & build_length_mask(symbols[context_len:], is_break[context_len:])
    )
    left = (powers @ symbols[:context_len])[gap_idx] % (SYMBOLS * powers[::-1])[
        left_idx
    ]
    right = (powers @ symbols[context_len:])[gap_idx]
    split_ngrams = (right - right % powers[right_idx]) // powers[:, None]
    merged_ngrams = (
        left * (n_contexts // powers[:, None]) + split_ngrams
    ) % SYMBOLS**ORDER
    in_word = np.arange(context_len)[:, None] <= right_idx + 1
    savings = model[left * SYMBOLS + BOUNDARY] + (
        (model[split_ngrams] - model[merged_ngrams]) * in_word
    ).sum(0)
    should_merge = np.zeros(symbols.shape[1], bool)
    should_merge[
        gap_idx[savings > np.where(is_spacing, SPACING_COST, SPLIT_COST)[gap_idx]]
    ] = True
    return should_merge


def make_deobfuscator(model: np.ndarray) -> Callable[[str], str]:
    """Return a function that maps a text to its most likely lower-cased decoding.

    Plain numbers are left unchanged, as are words whose only ambiguity is a double letter that the
    model expects. Adjacent tokens are decoded together when merging them may lower the cost.
    """
    costs = memoryview(model)
    has_letter = re.compile(_LETTER).search
    cache: dict[str, str] = {}

    def decode(text: str) -> str:
        return viterbi_decode(text, costs) if has_letter(text) else text

    def is_unlikely_double(match: re.Match) -> bool:
        ngram = BOUNDARY
        for char in match.string[max(0, match.end() - ORDER) : match.end()]:
            ngram = ngram * SYMBOLS + symbol_of(char)
        return costs[ngram] > DOUBLING_COST

    def decode_word(word: str) -> str:
        stripped = word.rstrip(_SENTENCE_MARKS)
        is_ambiguous = _AMBIGUOUS.search(stripped) or any(
            map(is_unlikely_double, _DOUBLE.finditer(stripped))
        )
        return decode(stripped) + word[len(stripped) :] if is_ambiguous else word

    def decode_fragments(marked_text: str) -> str:
        spans, can_extend = [], False
        for spaces, fragment in _FRAGMENT.findall(
            marked_text.replace(_SPLIT_MARKER, " ")
        ):
            if can_extend and has_letter(fragment):
                spans[-1][1].append(spaces + fragment)
            else:
                spans.append((spaces, [fragment]))
            can_extend = has_letter(fragment) and fragment[-1] not in _SENTENCE_MARKS
        return "".join(spaces + decode_word("".join(span)) for spaces, span in spans)

    def decode_and_cache(word: str) -> str:
        decoded = decode_fragments(word) if _SPLIT_MARKER in word else decode_word(word)
        if len(cache) >= _WORD_CACHE_SIZE:
            cache.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            cache[word] = decoded
        return decoded

    def deobfuscate(text: str) -> str:
        collapsed = _SPACED_OUT.sub(lambda match: decode(match[0]), text.lower())
        return "\n".join(
            " ".join(
                [cache.get(word) or decode_and_cache(word) for word in line.split(" ")]
            )
            for line in _mark_splits(collapsed, model).split("\n")
        )

    return deobfuscate
