"""Wu-Manber search for many phrases at once, over words instead of characters."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

Phrase = tuple[bytes, ...]


class Table(NamedTuple):
    """Shift and bucket tables of the phrases of similar length.

    Only the first ``span`` words of a phrase shape them.  A block is the last
    ``width`` words of the search window.  Its shift says how far the window can move
    without passing a phrase; where it is zero, the block's bucket holds the phrases to
    compare.  Unknown blocks allow the shift ``far``.
    """

    span: int
    width: int
    far: int
    shift: dict[Phrase, int]
    bucket: dict[Phrase, list[tuple[Phrase, list[Hashable]]]]


def _table(phrases: dict[Phrase, list[Hashable]]) -> Table:
    span = min(map(len, phrases))
    width = min(3, span)
    table = Table(span, width, span - width + 1, {}, {})
    for phrase, owners in phrases.items():
        for end in range(width, span + 1):
            block = phrase[end - width:end]
            table.shift[block] = min(table.shift.get(block, table.far), span - end)
        table.bucket.setdefault(phrase[span - width:span], []).append((phrase, owners))
    return table


def search_tables(phrases: Iterable[tuple[Phrase, Hashable]]) -> list[tuple]:
    """Tables that find the given phrases, as plain tuples that can be broadcast.

    Phrases are grouped by length (1, 2-3, 4-7, 8-15, ... words), because one short
    phrase would shorten the shifts of all others.  An owner may have several phrases,
    and a phrase several owners.
    """
    groups: dict[int, dict[Phrase, list[Hashable]]] = {}
    for phrase, owner in phrases:
        owners = groups.setdefault(len(phrase).bit_length(), {}).setdefault(phrase, [])
        if owner not in owners[-1:]:
            owners.append(owner)
    return [tuple(_table(group)) for length, group in sorted(groups.items()) if length]


def find_phrases(words: list[bytes], tables: list[tuple]) -> Iterator[tuple[int, int, list[Hashable]]]:
    """(first word, word after the last, owners) of each occurrence of each phrase."""
    total = len(words)
    for span, width, far, shift, bucket in tables:
        end = span
        while end <= total:
            block = tuple(words[end - width:end])
            step = shift.get(block, far)
            if step:
                end += step
                continue
            start = end - span
            for phrase, owners in bucket[block]:
                if words[start] == phrase[0] and tuple(words[start:start + len(phrase)]) == phrase:
                    yield start, start + len(phrase), owners
            end += 1
