"""Byte-pair encoding and decoding by forced-boundary splitting.

A byte pair that occurs inside no vocabulary token can never be merged, so the
place between its two bytes is a certain cut. The pieces between certain cuts
are encoded on their own and concatenated; the result equals the encoding of
the whole text. Short pieces repeat, so each worker remembers their ids and
looks most of a text up instead of merging it again.

Two kinds of cuts are used:

* White space occurs in no token of a vocabulary that drops it, so every text
  falls apart into words first.
* Inside a word, after lower-casing and the tokenizer's own splitting, every
  pair absent from the vocabulary is a cut. Only the last fragment carries the
  end-of-word mark. Words with special tokens, or with characters that may need
  Unicode composition, go through the tokenizer whole.

The operators work for tokenizer files (``tokenizers`` JSON) with a BPE model,
an end-of-word suffix, byte-level symbols and white space dropped.

Null and empty texts give no ids and decode to the empty string. Repeated rows
are encoded each on their own. Columns other than those named are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tempora.llm.text import Memo, quoted, utf8


#: Byte-level vocabularies write printable bytes as themselves and number the others from 256.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_OF_BYTE = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: Below this character every text is in its composed form, and lower case needs no context.
COMPOSED_UNTIL = "\u0250"


class FragmentCodec:
    """Encodes and decodes whole texts with one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        model = definition["model"]
        self.suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.suffix or definition.get("decoder"):
            raise ValueError(f"{path}: a BPE vocabulary with an end-of-word suffix and no decoder is needed")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.tokenizer = Tokenizer.from_file(path)
        self.final = self.tokenizer.model
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        stems = {token.removesuffix(self.suffix) for token in model["vocab"]}
        self.joined = {pair for stem in stems for pair in zip(stem, stem[1:])}
        if any("<|" not in token["content"] for token in definition["added_tokens"]):
            raise ValueError(f"{path}: special tokens are expected to hold <|")
        self.pretokens = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.tokens = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.words = Memo(self._encode_word)

    def fragments_of(self, pretoken: str) -> list[str]:
        """``pretoken`` cut between the symbols of every pair that no token holds."""
        if self.joined.issuperset(zip(pretoken, pretoken[1:])):
            return [pretoken]
        cuts = [i for i, pair in enumerate(zip(pretoken, pretoken[1:]), 1) if pair not in self.joined]
        return [pretoken[a:b] for a, b in zip([0, *cuts], [*cuts, len(pretoken)])]

    def _encode_pretoken(self, pretoken: str) -> bytes:
        # Printable ASCII stands for itself.
        symbols = pretoken if pretoken.isascii() else pretoken.encode().decode("latin-1").translate(SYMBOL_OF_BYTE)
        *inner, last = self.fragments_of(symbols)
        ids = [token.id for fragment in inner for token in self.inner.tokenize(fragment)]
        ids += [token.id for token in self.final.tokenize(last)]
        return pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        lowered = text.lower()
        if "<|" not in text and text.isprintable() and (text.isascii() or max(text + lowered) < COMPOSED_UNTIL):
            pretokens = self.pretokens(lowered)
            if pretokens == [text]:
                return self._encode_pretoken(text)
            return b"".join([self.words[pretoken.encode()] for pretoken in pretokens])
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(tokenizer_path: str) -> FragmentCodec:
    """One codec per worker and file."""
    return FragmentCodec(tokenizer_path)


def encoder(tokenizer_path: str) -> Callable[[Column], Column]:
    """A column function from UTF-8 text to packed ids (little-endian, 32 bits each)."""

    @F.pandas_udf("binary")
    def encode(text: pd.Series) -> pd.Series:
        return text.map(codec(tokenizer_path).encode)

    return encode


def decoder(tokenizer_path: str) -> Callable[[Column], Column]:
    """A column function from packed ids to the decoded text, special tokens included."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(codec(tokenizer_path).decode)

    return decode


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, and ``ids``, the packed token ids of its whole text."""
    return docs.select(quoted(id_column), encoder(tokenizer_path)(utf8(text_column)).alias("ids"))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for."""
    return encoded.withColumn("decoded", decoder(tokenizer_path)(F.coalesce("ids", F.lit(b""))))


def round_trip(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Like :func:`encode_texts` and :func:`decode_ids` in turn, with one codec in a task's memory, not two."""

    @F.pandas_udf("ids binary, decoded string")
    def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
        own = codec(tokenizer_path)
        ids = [own.encode(text) for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]})

    both = encode_and_decode.asNondeterministic()(utf8(text_column)).alias("both")
    return docs.select(quoted(id_column), both).select(quoted(id_column), "both.ids", "both.decoded")
