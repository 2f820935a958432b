"""Split messages into original and quoted text, and hash both for matching."""

import re
from collections.abc import Iterator
from itertools import groupby

import xxhash

# Shorter passages, such as "Yes.", are too generic to attribute to a source.
MIN_PASSAGE_CHARS = 8

# Text without any of these substrings has no quote marker or "Original Message" separator.
QUOTE_MARKERS = (">", "--")

_MARKERS = re.compile(r" {0,3}(?:> {0,3})*>")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb\b.*|a écrit ?|escribió):\s*$"
)
_MAX_ATTRIBUTION_CHARS = 200
_ORIGINAL_MESSAGE_SEPARATOR = re.compile(
    r"\s*-{2,} ?Original Message ?-{2,}\s*", re.IGNORECASE
)
_SENTENCE_END = re.compile(r"[.!?]\s|\n\s*\n")
_WORD = re.compile(r"\w+")


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Parse each line into a (quote level, content) pair, with quote markers removed.

    Unquoted text is level 0, and each ">" adds a level. An "Original Message" separator adds a
    level to everything below it. Attribution lines that introduce a quote, such as "Sam wrote:",
    are dropped. Inside an unquoted code fence, ">" is treated as literal text.
    """
    lines, base_level, in_code_fence = [], 0, False
    for line in text.split("\n"):
        markers = None if in_code_fence else _MARKERS.match(line)
        level = base_level + (markers[0].count(">") if markers else 0)
        content = line[markers.end() :] if markers else line
        if (
            not markers
            and not in_code_fence
            and _ORIGINAL_MESSAGE_SEPARATOR.fullmatch(line)
        ):
            base_level += 1
            continue
        if level == 0 and line.lstrip().startswith("```"):
            in_code_fence = not in_code_fence
        if lines and level > lines[-1][0]:
            _drop_attribution(lines)
        lines.append((level, content))
    return lines


def _drop_attribution(lines: list[tuple[int, str]]) -> None:
    index = -2 if len(lines) > 1 and not lines[-1][1].strip() else -1
    if len(lines[index][1]) <= _MAX_ATTRIBUTION_CHARS and _ATTRIBUTION.search(
        lines[index][1]
    ):
        del lines[index:]


def strip_quotes(text: str) -> str:
    """Remove quoted text from a message. A message without quotes is returned unchanged."""
    lines = (
        parse_quote_levels(text)
        if any(marker in text for marker in QUOTE_MARKERS)
        else []
    )
    if not any(level for level, _ in lines):
        return text
    blocks = [
        block.strip("\r\n")
        for level, block in _group_by_quote_level(lines)
        if level == 0
    ]
    return "\n".join(block for block in blocks if block.strip())


def extract_passages(text: str) -> list[tuple[int, int, int]]:
    """Return a message's distinct passages as (quote level, hash, length) tuples.

    Passages are lines and sentences, normalized to lowercase words. Sentences still match when a
    quote has been rewrapped, and lines match when only a single line is quoted.
    """
    passages = set()
    for level, block in _group_by_quote_level(parse_quote_levels(text)):
        for passage in {*block.split("\n"), *_SENTENCE_END.split(block)}:
            normalized = " ".join(_WORD.findall(passage.casefold()))
            if len(normalized) >= MIN_PASSAGE_CHARS:
                passages.add(
                    (
                        level,
                        xxhash.xxh3_64_intdigest(normalized.encode()) >> 1,
                        len(normalized),
                    )
                )
    return sorted(passages)


def _group_by_quote_level(lines: list[tuple[int, str]]) -> Iterator[tuple[int, str]]:
    for level, group in groupby(lines, key=lambda line: line[0]):
        yield level, "\n".join(content for _, content in group)
