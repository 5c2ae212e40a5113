"""Encoding of whole texts from remembered parts.

Byte-level tokenizers split a text before every space that follows a visible
character, whatever stands around it. So the codes of a text are the codes of
its space-led parts in order, and each different part is encoded once.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

CUT = re.compile(r"(?<=\S)(?= )")
# White space before a space or at the end: such texts are cut by CUT, others by str.split.
IRREGULAR = re.compile(r"\s(?: |\Z)")

Encode = Callable[[list[str]], list[bytes]]

_held: dict[tuple, object] = {}


def held_alone(make: Callable) -> Callable:
    """``make``, which remembers its last result until this or another such function makes a new one.

    Worker processes are reused: what one step has learnt goes when the next step starts to learn.
    """
    @wraps(make)
    def get(*args):
        key = (make.__module__, make.__qualname__, *args)
        if key not in _held:
            _held.clear()
            gc.collect()  # coders and their memos refer to each other
            _held[key] = make(*args)
        return _held[key]
    return get


def blocks(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """``texts`` in lists of about ``chars`` characters, so that their parts fit in memory."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


class PartCodes:
    """Codes of texts, from a memo of the codes of their parts.

    ``encode`` maps parts to their codes as bytes. The memo has two halves of about ``limit``
    parts. When the newer half is full, it becomes the older one, whose parts are forgotten
    unless they come again. That changes no result.
    """

    def __init__(self, encode: Encode, limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self.led: list[dict[str, bytes]] = [{}, {}]  # by the part without its leading space
        self.whole: list[dict[str, bytes]] = [{}, {}]  # first parts, and parts of irregular texts

    def _learn(self, memo: list[dict[str, bytes]], seen: set[str], lead: str) -> None:
        if len(memo[0]) > self.limit:
            memo[:] = {}, memo[0]
        newer, older = memo
        new = [x for x in seen if x not in newer]
        if older:
            newer.update((x, older[x]) for x in new if x in older)
            new = [x for x in new if x not in older]
        newer.update(zip(new, self.encode([lead + x for x in new])))

    def of(self, texts: list[str]) -> list[bytes]:
        """Codes of every text of a block."""
        led, whole = [], []
        for text in texts:
            if IRREGULAR.search(text):
                led.append(())
                whole.append(CUT.split(text))
            else:
                first, *rest = text.split(" ")
                led.append(rest)
                whole.append((first,))
        self._learn(self.led, set().union(*led), " ")
        self._learn(self.whole, set().union(*whole), "")
        a, b = self.whole[0].__getitem__, self.led[0].__getitem__
        return [b"".join(map(a, w)) + b"".join(map(b, r)) for w, r in zip(whole, led)]
