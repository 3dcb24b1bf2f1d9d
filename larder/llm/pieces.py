"""Encoding of many texts by looking up the pieces they share.

A byte-level tokenizer splits text into words before it merges bytes, and a
single blank between two words always begins the second. Text can therefore be
cut there, and each distinct piece needs encoding only once per task process.
Texts with other white space, or with special tokens, are encoded whole.
"""

from __future__ import annotations

MOST_PIECES = 1_000_000


class PieceEncoder:
    """Packs each text's token ids as little-endian unsigned 32-bit values.

    Subclasses encode missing pieces and uncommon texts. The memory of pieces
    is emptied when full; that changes speed only.
    """

    most_pieces = MOST_PIECES

    def __init__(self, special: list[str]):
        self.special = special
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of pieces; each stands after a blank unless it begins with a newline."""
        raise NotImplementedError

    def encode_whole(self, text: str) -> bytes:
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids per text; NULL counts as empty."""
        if len(self.known) > self.most_pieces:
            self.known.clear()
        cut = [self.cut(text or "") for text in texts]
        missing = list(set().union(*filter(None, cut)).difference(self.known))
        self.known.update(zip(missing, self.encode_pieces(missing)))
        get = self.known.__getitem__
        # The newline put before the first piece is one token of four bytes.
        return [b"".join(map(get, pieces))[4:] if pieces else self.encode_whole(text or "") for pieces, text in zip(cut, texts)]

    def cut(self, text: str) -> list[str] | None:
        """The text's pieces, or None if its white space or special tokens need care."""
        if not text or "\0" in text or " ".join(text.split()) != text.replace("\n", " "):
            return None
        if any(token in text for token in self.special):
            return None
        return ("\n" + text.replace("\n", " \n")).split(" ")
