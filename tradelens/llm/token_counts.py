"""Token counts under a unigram vocabulary, without making the tokens.

The best segmentation of a text is the one whose pieces' scores add up to most.
An Aho-Corasick automaton finds every piece of the vocabulary in one pass over the
text, and each position keeps the best score of the text before it and the number
of tokens that took.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the pieces
UNKNOWN_PENALTY = 10.0  # an unknown character scores so much less than the worst piece


class UnigramCounter:
    """Counts tokens of whole texts.

    A text gets a space in front. On equal scores the longer last piece wins, as
    pieces are tried from their left end on and only a better score replaces one.
    An unknown character counts as its UTF-8 bytes with ``byte_fallback``; otherwise
    neighbouring unknown characters are one token together.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]], byte_fallback: bool, limit: int = 1_000_000):
        import ahocorasick
        self.found, self.limit, self.fallback = ahocorasick.Automaton(), limit, byte_fallback
        scores = dict(pieces)
        for piece, score in scores.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.single = {x for x in scores if len(x) == 1}
        # If no piece has a space behind another character, every such space starts a new token,
        # and parts between them can be counted apart and remembered.
        self.apart = not any(re.search(f"[^{SPACE}]{SPACE}", x) for x in scores)
        self.counts: dict[str, int] = {}

    def _segment(self, text: str) -> int:
        """Tokens of a text in which spaces are already replaced."""
        n = len(text)
        score, tokens = [0.0] + [None] * n, [0] * (n + 1)
        unknown = [False] * (n + 1)  # whether the best last token is unknown
        at = 0

        def close(upto: int) -> None:
            """End positions up to ``upto`` get their unknown single character, the shortest piece."""
            nonlocal at
            while at < upto:
                if text[at] not in self.single:
                    value = score[at] + self.unknown
                    if score[at + 1] is None or value > score[at + 1]:
                        score[at + 1], unknown[at + 1] = value, True
                        size = len(text[at].encode("utf-8", "surrogatepass")) if self.fallback else 1 - unknown[at]
                        tokens[at + 1] = tokens[at] + size
                at += 1

        for last, (length, value) in self.found.iter(text):  # at each end, the longest piece comes first
            close(last)
            start = last + 1 - length
            value += score[start]
            if score[last + 1] is None or value > score[last + 1]:
                score[last + 1], tokens[last + 1], unknown[last + 1] = value, tokens[start] + 1, False
        close(n)
        return tokens[n]

    def _part(self, part: str) -> int:
        if part not in self.counts:
            if len(self.counts) > self.limit:
                self.counts.clear()
            self.counts[part] = self._segment(SPACE + part.replace(" ", SPACE))
        return self.counts[part]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null or empty text."""
        if not text:
            return 0
        if not self.apart:
            return self._segment(SPACE + text.replace(" ", SPACE))
        parts = text.split(" ") if not re.search(f" (?: |\\Z)|\\A |{SPACE}", text) else None
        if parts is None:
            whole = SPACE + text.replace(" ", SPACE)
            parts = [x[1:] for x in re.findall(f"{SPACE}+[^{SPACE}]*", whole)]
        try:
            return sum(map(self.counts.__getitem__, parts))
        except KeyError:
            return sum(map(self._part, parts))


@lru_cache(maxsize=2)
def piece_counter(piece_file: str) -> UnigramCounter:
    """A counter for the pieces and scores of a sentencepiece file; one per worker process."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    ids = range(model.get_piece_size())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return UnigramCounter(pieces, any(map(model.is_byte, ids)))


def token_count(text: Column | str, piece_file: str) -> Column:
    """Tokens of each whole text."""
    @F.pandas_udf("long")
    def counted(texts):
        own = piece_counter(piece_file)
        return texts.map(own.count).astype("int64")

    return counted(text)
