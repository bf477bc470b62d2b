"""Token counts of whole documents under a byte-level BPE tokenizer file.

Long documents are encoded in overlapping chunks. Two neighbouring chunks are
spliced at a position in their overlap where both have a token boundary and white
space follows a visible character. Byte-level BPE always starts a new piece there,
whatever comes before, so the tokens on both sides are those of the whole text.
Where an overlap has no such position it is widened, up to the whole document.

Very long runs of white space are encoded by themselves, as the pattern that splits
text would track back over all of them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What ``\\s`` means there, and from how many characters on a run is encoded by itself.
SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = 10_000
SPACE_RUN = re.compile(f"[{SPACES}]*")
#: Where a new piece starts in any text.
BREAK = re.compile(r"(?<=\S)[ \n]")


def _byte_values() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def long_runs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each run of at least ``LONG_RUN`` white space characters.

    Such a run covers a multiple of that number, so only these positions are looked at.
    """
    at = 0
    while at < len(text):
        if text[at] in SPACES:
            before = text[max(0, at - LONG_RUN):at]
            start, end = at - len(before) + len(before.rstrip(SPACES)), SPACE_RUN.match(text, at).end()
            if end - start >= LONG_RUN:
                yield start, end
            at = max(at, end - 1)
        at += LONG_RUN - at % LONG_RUN


class Encoder:
    """Encodes as the ``tokenizers`` library does with the given JSON file, several times faster.

    Takes byte-level BPE files without normalizer or prefix space whose ids follow
    the order of merges, and raises ``ValueError`` for any other.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        vocab = model["vocab"]
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
        ids = [vocab[m] for m in merges]
        if (before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True)
                or spec.get("normalizer") or ids != sorted(ids)):
            raise ValueError("needs a plain byte-level BPE tokenizer file")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        value = _byte_values()
        ranks = {bytes(value[c] for c in token): i for token, i in vocab.items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self._one_piece = tiktoken.Encoding("one piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(self._encoding.n_vocab, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._sizes[i] = len(token)
        self._longest_special = max(map(len, special), default=0)

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all")

    def ends(self, tokens: list[int]) -> np.ndarray:
        """Where each token ends, in bytes."""
        return np.cumsum(self._sizes[tokens])

    def count(self, text: str, chunk: int = 1 << 16, overlap: int = 1 << 10) -> int:
        """Number of tokens; texts of more than ``chunk`` characters are encoded piece by piece."""
        total = at = 0
        for start, end in long_runs(text):
            # The last character of a run goes with the text after it; the others are one piece.
            stop = end - (end < len(text))
            total += self._count(text[at:start], chunk, overlap) + len(self._one_piece.encode_ordinary(text[start:stop]))
            at = stop
        return total + self._count(text[at:], chunk, overlap)

    def _count(self, text: str, chunk: int, overlap: int) -> int:
        total = start = 0
        end = chunk
        while end < len(text):
            tokens = self.encode(text[start:end])
            splice = self._splice(text, start, end, overlap, tokens)
            if splice is None:  # no common boundary: take a longer chunk with a wider overlap
                overlap, end = overlap * 2, end + max(overlap, end - start)
                continue
            total, start = total + splice[0], splice[1]
            end = start + chunk
        return total + len(self.encode(text[start:]))

    def _splice(self, text: str, start: int, end: int, overlap: int, tokens: list[int]) -> tuple[int, int] | None:
        """Tokens up to the last stable boundary that this chunk shares with the next one, and its position."""
        after = max(start, end - overlap)
        ends = self.ends(tokens)
        following = self.ends(self.encode(text[after:end + overlap])) + len(text[start:after].encode())
        # What the cut at the end may have changed: a special token or the last white space.
        for match in reversed([*BREAK.finditer(text, after + 1, end - self._longest_special - 1)]):
            at = len(text[start:match.start()].encode())
            i = int(np.searchsorted(ends, at))
            if ends[i] == at and following[np.searchsorted(following, at)] == at:
                return i + 1, match.start()
        return None


def count_tokens(documents: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """Columns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``definition`` is the content of the tokenizer's JSON file; it is sent to the
    executors, which need no file of their own. Special tokens are recognised inside
    texts and none are added. NULL counts as empty. Repeated rows stay, and other
    columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("n_bytes long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.DataFrame({"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [encoder.count(t) for t in texts]},
                               dtype=np.int64)

    return documents.select("doc_id", count("text").alias("of")).select(
        "doc_id", "of.*", (F.col("of.n_tokens") > limit).alias("over_limit"))
