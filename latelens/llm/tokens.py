"""Token ids and token counts of whole texts, one vocabulary lookup per distinct word.

Byte-pair merges never cross certain blanks: a single space between two
visible characters always ends one token and begins another. Texts are cut at
these safe boundaries, each distinct part of a task is encoded once, and the
results are put together with NumPy. Parts without a safe boundary, such as
texts in scripts without spaces, stay whole, so the ids equal those of encoding
the text at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.llm.words import by_bytes, hash_slices, text_buffer

#: Distinct parts that a task remembers before it starts anew.
REMEMBERED = 1 << 20

#: Marks that byte-level vocabularies always part from a letter before them.
MARKS = b".,;:!?"

#: How byte-level vocabularies part a text before merging.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")

#: Parts that can stand between line feeds without changing their ids.
_PLAIN = re.compile(r"[ !-~À-ÿ][!-~À-ÿ]*").fullmatch


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions of single spaces between two characters of printable ASCII or À to ÿ."""
    printable = (data > 0x20) & (data < 0x7F)
    begins = printable | (data == 0xC3)
    ends = printable.copy()
    ends[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    return np.flatnonzero((data[1:-1] == 0x20) & ends[:-2] & begins[2:]) + 1


def mark_cuts(data: np.ndarray) -> np.ndarray:
    """Positions of marks right after an ASCII letter, and of line feeds between printable
    ASCII characters together with the positions behind them."""
    lower = data | 0x20
    letter = (lower >= 97) & (lower <= 122) & (data < 0x80)
    mark = np.isin(data, np.frombuffer(MARKS, np.uint8))
    printable = (data > 0x20) & (data < 0x7F)
    feeds = np.flatnonzero((data[1:-1] == 0x0A) & printable[:-2] & printable[2:]) + 1
    return np.concatenate([np.flatnonzero(mark[1:] & letter[:-1]) + 1, feeds, feeds + 1])


class Vocabulary:
    """A tokenizer file, read on the driver and shipped to the tasks by value.

    ``.json`` files belong to the tokenizers library, ``.model`` files to
    sentencepiece. Special strings inside texts are handled as the library
    does by default; no begin, end or padding tokens are added.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.is_piece_model = path.endswith(".model")
        self.keeps_space, self.splits = True, False
        if self.is_piece_model:
            # Safe only if no piece holds a blank after another character and a
            # blank is put before the text, as before every word.
            self.keeps_space = False
            self.splits = self._piece_model_splits()
        else:
            spec = json.loads(self.content)
            before = spec.get("pre_tokenizer") or {}
            self.splits = (not spec.get("normalizer") and before.get("type") == "ByteLevel"
                           and before.get("use_regex") and not before.get("add_prefix_space")
                           and not any(re.search(r"[\s.,;:!?]", t["content"]) or t["lstrip"]
                                       or t["rstrip"] or t["single_word"]
                                       for t in spec["added_tokens"]))

    def _piece_model_splits(self) -> bool:
        model = self.open()
        blank = "\u2581"
        pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
        return (all(blank not in piece.lstrip(blank) for piece in pieces)
                and model.encode("a  b a", out_type=str)
                == [*model.encode("a  b", out_type=str), *model.encode("a", out_type=str)]
                and model.encode(" a") != model.encode("a"))

    def open(self):
        """The library's tokenizer object."""
        if self.is_piece_model:
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.content.decode())

    def encoder(self):
        """A function from a list of texts to ``(order, lengths, ids)``: the texts in the order
        in which they were encoded, their numbers of tokens and all their ids in a row."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the unit of parallel work
        model = self.open()

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            if self.is_piece_model:
                found = model.encode(texts, num_threads=1)
            else:
                found = [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for own in found for i in own), np.int32, int(lengths.sum()))
            return np.arange(len(texts)), lengths, ids

        lines = None if self.is_piece_model or not self.splits else self._line_encoder()
        if lines is None:
            return encode

        def encode_joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Encode short parts as the lines of one text, which spares a call for each."""
            plain = [i for i, text in enumerate(texts) if _PLAIN(text) and "<|" not in text]
            chosen = np.zeros(len(texts), bool)
            chosen[plain] = True
            rest = np.flatnonzero(~chosen)
            lengths, ids = lines([texts[i] for i in plain])
            _, more, others = encode([texts[i] for i in rest])
            return (np.concatenate([np.array(plain, np.int64), rest]),
                    np.concatenate([lengths, more]), np.concatenate([ids, others]))

        return encode_joined

    def _line_encoder(self):
        """The same merges run by tiktoken, which is several times faster on rare words.

        Possible where a token's id is also the rank of its merge and special
        tokens hold ``<|``; None otherwise.
        """
        import tiktoken

        spec = json.loads(self.content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
        special = {t["content"] for t in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        if ([vocab.get(token) for token in joined] != list(range(256, 256 + len(joined)))
                or not all("<|" in token for token in special)):
            return None
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocab.items()
                 if token not in special}
        model = tiktoken.Encoding("lines", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
        feed = ranks[b"\n"]

        def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            if not texts:
                return np.zeros(0, np.int64), np.zeros(0, np.int32)
            ids = np.array(model.encode_ordinary("\n".join(texts)), np.int32)
            feeds = np.flatnonzero(ids == feed)
            bounds = np.concatenate([[-1], feeds, [len(ids)]])
            return np.diff(bounds) - 1, ids[ids != feed]

        return encode


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters for themselves, characters from U+0100 on for the other bytes in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes text columns within one task and remembers the distinct parts it has seen."""

    def __init__(self, vocabulary: Vocabulary, with_ids: bool):
        self.vocabulary, self.with_ids = vocabulary, with_ids
        self.encode = vocabulary.encoder()
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.begins = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filled = np.flatnonzero(np.diff(offsets))
        cuts = safe_cuts(data) if self.vocabulary.splits else np.zeros(0, np.int64)
        if self.vocabulary.splits and not self.vocabulary.is_piece_model:
            cuts = np.concatenate([cuts, mark_cuts(data)])
        # Beside the bounds of a document, the neighbour belongs to another text.
        bound = np.zeros(len(data) + 2, bool)
        bound[offsets] = bound[offsets + 1] = bound[offsets - 1] = True
        starts = np.sort(np.concatenate([offsets[filled], cuts[~bound[cuts]]]))
        is_cut = ~bound[starts]
        ends = np.append(starts[1:], len(data))[:len(starts)]
        if not self.vocabulary.keeps_space:
            starts = starts + is_cut
        return starts, ends

    def _learn(self, data: np.ndarray, starts, ends, keys, at) -> None:
        raw = data.tobytes()
        order, lengths, ids = self.encode([raw[s:e].decode("utf-8", "replace")
                                           for s, e in zip(starts.tolist(), ends.tolist())])
        slots = np.empty(len(order), np.int64)
        slots[order] = np.arange(len(order)) + len(self.lengths)
        if self.with_ids:
            self.begins = np.concatenate([self.begins,
                                          np.cumsum(lengths) - lengths + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every part, and the range of parts of every text."""
        data, offsets = text_buffer(texts)
        starts, ends = self._parts(data, offsets)
        first = np.searchsorted(starts, offsets, "left")
        keys, example, part = np.unique(hash_slices(data, starts, ends), return_index=True,
                                        return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            pick = example[new]
            self._learn(data, starts[pick], ends[pick], keys[new], at[new])
            at = np.searchsorted(self.keys, keys)
        return self.slots[at][part], first

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text."""
        slots, first = self._look_up(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.lengths[slots])])[first])

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins (one more than texts)."""
        slots, first = self._look_up(texts)
        lengths = self.lengths[slots]
        ends = np.cumsum(lengths)
        source = np.repeat(self.begins[slots] - (ends - lengths), lengths) + np.arange(
            int(ends[-1]) if len(ends) else 0)
        return self.ids[source], np.concatenate([[0], ends])[first]


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """The number of tokens of each text; 0 for null and empty texts.

    Only lengths leave the tasks. Work goes by slices of equal bytes, so a few
    very long texts don't swell a batch.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, with_ids=False)
        for texts in batches:
            found = [encoder.count(part) for part in by_bytes(texts)]
            yield pa.array(np.concatenate(found) if found else np.zeros(0, np.int64), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int = 4096,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Null texts count as empty. Repeated rows give repeated results; other
    columns are not read.
    """
    counted = docs.select(
        F.col(key), F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col(text), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
