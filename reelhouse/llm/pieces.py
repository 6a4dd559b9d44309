"""SentencePiece encoding and decoding of whole corpora with a given BPE model.

A text is cut into marked words (word marks with the characters after them),
which no piece crosses. The distinct words of a batch are sorted, which makes
them a trie in depth-first order, and a Viterbi pass runs over it: its table
holds the best last piece of every prefix and is reused for the prefix that a
word shares with the one before. For a BPE model a path is allowed exactly where
merging would leave each two neighbouring pieces apart; one path survives, the
same that merging by score finds. While the pass moves along a word it keeps the
longest ending that can still grow into a piece, so it only tries real pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.shared import read_table, small_batches, worker_state

MARK = "▁"


class Ending(dict):
    """The longest end of the characters read so far that starts a piece; ``ending[character]`` is the next one.

    ``pieces`` has the pieces of two or more characters that end here, longest first.
    """

    def __init__(self, text: str, order: dict[str, float], known: dict[str, "Ending"]):
        self.text, self.order, self.known = text, order, known
        self.pieces = [(len(text) - i, text[i:]) for i in range(len(text) - 1) if text[i:] in order]

    def __missing__(self, character: str) -> "Ending":
        text = self.text + character
        while text not in self.known:
            text = text[1:]
        found = self.known[text] = self.known[text] or Ending(text, self.order, self.known)
        if self.text:  # the empty ending meets every character there is
            self[character] = found
        return found


class PieceEncoder:
    """Encodes and decodes texts with the pieces of one serialized BPE model."""

    def __init__(self, model: bytes, max_words: int = 100_000):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i)
        self.ids = {p.id_to_piece(i): i for i in range(p.get_piece_size()) if not special(i)}
        if any(MARK in piece[1:] and piece.strip(MARK) for piece in self.ids):
            raise ValueError("the model has pieces that cross words")
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [b"" if p.is_control(i) else bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i)
                        else p.id_to_piece(i).encode() for i in range(p.get_piece_size())]
        self.order = {piece: -p.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.halves = {piece: self._last_merge(piece) for piece in self.order}
        self.order = {piece: at for piece, at in self.order.items() if self.halves[piece]}
        self.endings = dict.fromkeys(piece[:i] for piece in self.order for i in range(len(piece) + 1)) | {"": None}
        self.endings[""] = Ending("", self.order, self.endings)
        self.spelling = {piece: self._piece_ids(piece) for piece in self.ids}
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.max_words = max_words

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last to make ``piece``; None if it never does."""
        parts = list(piece)
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.order.get(parts[i] + parts[i + 1], float("inf")))
            if parts[at] + parts[at + 1] not in self.order:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces.

        Merges are undone from the latest on; a piece across the border that
        would have been made before the merge just undone rules the pair out.
        """
        before = float("inf")
        while True:
            across = self.order.get(left + right)
            if across is not None and across < before:
                return False
            made_left, made_right = self.order.get(left, -1), self.order.get(right, -1)
            if made_left > made_right:
                before, left = made_left, self.halves[left][1]
            elif made_right >= 0:
                before, right = made_right + 0.5, self.halves[right][0]  # of equal merges the left one comes first
            else:
                return True

    def _piece_ids(self, piece: str) -> bytes:
        return np.array([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8", "replace")], "<i4").tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in sorted order, keeping the table of their common prefixes."""
        apart, spelling = self.apart, self.spelling
        previous, last, endings = "", [""], [self.endings[""]]  # at i: of the first i characters
        for word in sorted(words):
            shared = 0
            for before, character in zip(previous, word):
                if before != character:
                    break
                shared += 1
            del last[shared + 1:], endings[shared + 1:]
            ending = endings[shared]
            for end, character in enumerate(word[shared:], shared + 1):
                ending = ending[character]
                endings.append(ending)
                for size, piece in ending.pieces:
                    start = end - size
                    if start:
                        pair = last[start], piece
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self.stays_apart(*pair)
                        if not fits:
                            continue
                    last.append(piece)
                    break
                else:  # no longer piece fits, so the character stands alone
                    last.append(character)
            ids, end = [], len(word)
            while end:
                piece = last[end]
                ids.append(spelling.get(piece) or self._piece_ids(piece))
                end -= len(piece)
            ids.reverse()
            self.known[word] = b"".join(ids)
            previous = word

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        cut = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall
        words = [cut(self.processor.normalize(t)) if t else [] for t in texts]
        if len(self.known) > self.max_words:
            self.known.clear()
        if len(self.apart) > self.max_words:
            self.apart.clear()
        self.learn(set().union(*words) - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "<i4") for w in words]

    def decode(self, ids: Iterable[int]) -> str:
        """The (normalized) text of the ids."""
        text = b"".join(map(self.spelled.__getitem__, np.asarray(ids, np.int32).tolist())).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if text.startswith(" ") else text


def encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder for a model."""
    held = worker_state("piece_encoders")
    return held.get(model) or held.setdefault(model, PieceEncoder(model))


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``documents`` with ``piece_ids`` (array<int>), in place of a column of that name.

    Null and empty texts get an empty list. Rows are independent: repeated rows,
    null ids and other columns pass through.
    """
    small_batches(documents.sparkSession)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(model).encode(texts))

    return documents.withColumn("piece_ids", encode(text))


def decode_texts(encoded: DataFrame, model: bytes, ids: str = "piece_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of the ids; null ids give a null text."""
    small_batches(encoded.sparkSession)

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else encoder(model).decode(x) for x in lists], dtype=object)

    # Spark would hand decode() the call that made the ids, and encode again; a condition between them keeps the ids.
    return encoded.withColumn("decoded", decode(F.when(F.col(ids).isNotNull(), F.col(ids))))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    model = read_model()
    encoded = encode_texts(read_table(spark, source_dir, "documents").select("doc_id", "text"), model)
    return decode_texts(encoded, model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"), "piece_ids")
