"""Byte-level BPE through the ``tokenizers`` library, run once per distinct word of a batch.

A text is cut at every single space between two non-space characters.  No match of the usual
byte-level split pattern reaches over such a space, so each part encodes on its own, and a part
that repeats is encoded once and its ids copied.  Texts with other white space next to a space
are encoded whole.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

#: White space beside a space (or a space at either end), as a regular expression.
_SPACE = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
UNEVEN = rf"[{_SPACE}] | [{_SPACE}]|^ | $"

#: Encoded words kept between batches before the store starts anew.
KEPT_WORDS = 250_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(rest)}


#: The same as a translation table for text that holds one character per byte.
SHOWN = byte_characters()
#: The first character after the Latin letters of western languages.
LATIN_END = "\u0250"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def model_from_ranks(ranks: dict[bytes, int]) -> models.BPE:
    """A BPE model that merges the adjacent pair whose joined bytes have the lowest rank.

    Every way to cut a token into two known tokens is a merge, ordered by the token's rank.
    """
    name = {token: "".join(map(SHOWN.__getitem__, token)) for token in ranks}
    merges = [
        (name[token[:cut]], name[token[cut:]])
        for token, _ in sorted(ranks.items(), key=lambda item: item[1])
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    return models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)


class ByteBpe:
    """Encode Arrow string arrays to token ids, and decode ids to bytes."""

    def __init__(self, model: models.BPE | None, token_bytes: dict[int, bytes]):
        self.model, self.token_bytes = model, token_bytes
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self._known: dict[str, bytes] = {}

    @classmethod
    def from_json(cls, path: str) -> ByteBpe:
        """From a ``tokenizers`` file; special tokens in a text are ordinary text."""
        tokenizer = Tokenizer.from_file(path)
        back = {c: b for b, c in SHOWN.items()}
        table = {i: bytes(back[c] for c in t) for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if all(c in back for c in t)}
        return cls(tokenizer.model, table)

    @classmethod
    def from_ranks(cls, path: str) -> ByteBpe:
        """From a rank file, with the results of the ``tiktoken`` library."""
        ranks = read_ranks(path)
        return cls(model_from_ranks(ranks), {r: t for t, r in ranks.items()})

    @classmethod
    def decoder(cls, path: str) -> ByteBpe:
        """From a rank file, for decoding only: without the merges, which take most of the memory."""
        return cls(None, {r: t for t, r in read_ranks(path).items()})

    def ids(self, text: str) -> list[int]:
        tokenize, word = self.model.tokenize, text[1:-1]
        if text[:1] == " " and word.isalpha() and max(word) < LATIN_END and (text[-1] in ".," or "a" <= text[-1] <= "z"):
            # A space, Latin letters and perhaps a full stop or comma: the split is known.
            shown = text.encode().decode("latin-1").translate(SHOWN)
            tokens = tokenize(shown[:-1]) + tokenize(shown[-1]) if text[-1] in ".," else tokenize(shown)
            return [token.id for token in tokens]
        return [token.id for piece, _ in self.split.pre_tokenize_str(text) for token in tokenize(piece)]

    def _stored(self, parts: list[str]) -> list[bytes]:
        if len(self._known) > KEPT_WORDS:
            self._known = {}
        known, out = self._known, []
        for part in parts:
            ids = known.get(part)
            if ids is None:
                ids = array("I", self.ids(part)).tobytes()
                if len(part) <= 64:
                    known[part] = ids
            out.append(ids)
        return out

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text, as ``uint32`` arrays; null counts as empty."""
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, UNEVEN)
        words = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        index = coded.indices.to_numpy()
        # A word after the first carries the space before it.
        plain = coded.dictionary.to_pylist()
        stored = self._stored([" " + w for w in plain])
        sizes = np.fromiter(map(len, stored), np.int64, len(stored)) // 4
        starts = np.cumsum(sizes) - sizes
        pool = np.frombuffer(b"".join(stored), np.uint32)
        for k, whole in enumerate(uneven.to_pylist()):
            if whole:
                yield np.array(self.ids(texts[k].as_py()), np.uint32)
                continue
            own = index[ends[k] : ends[k + 1]]
            head = np.frombuffer(self._stored([plain[own[0]]])[0], np.uint32)
            own = own[1:]
            size = sizes[own]
            total = int(size.sum())
            shift = np.repeat(starts[own] - (np.cumsum(size) - size), size)
            yield np.concatenate([head, pool[np.arange(total) + shift]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of ids; characters split over several tokens come out whole."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def character_offsets(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Per id, the first character it holds a byte of and the one after the last."""
        spans, seen = [], 0
        for token in map(self.token_bytes.__getitem__, ids.tolist()):
            # Continuation bytes (10xxxxxx) belong to the character begun before them.
            begun = sum(b & 0xC0 != 0x80 for b in token)
            spans.append((seen - (token[0] & 0xC0 == 0x80), seen + begun))
            seen += begun
        return spans
