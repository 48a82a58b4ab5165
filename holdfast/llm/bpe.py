"""Byte-level BPE: encode documents to token ids with offsets, and decode ids back to text."""

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from holdfast.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    split_batches,
)
from holdfast.llm.codec import codec_for
from holdfast.llm.corpus import doc_id, text_or_empty
from holdfast.llm.vocabulary import Vocabulary

_ENCODED_SCHEMA = (
    "doc_id long, token_ids array<int>, starts array<int>, ends array<int>"
)
_DECODED_SCHEMA = "doc_id long, content binary, text string, head binary, tail binary"

_UTF8_CONTINUATION = re.compile(rb"[\x80-\xBF]{0,3}")


def prepare_tokenizer_input(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 bytes with U+FFFD."""
    return docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenise each row into ``doc_id``, ``token_ids``, ``starts`` and ``ends``.

    Token spans are in code points, and tokens that split a multi-byte character each span that
    character. With ``decode_again``, a ``content`` column holds the decoded bytes for verifying a
    lossless round trip.

    Null or empty text yields empty lists, and long text is not truncated. Rows are encoded
    independently, so null and duplicate ids pass through, and empty input yields empty output.
    """

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            codec = codec_for(vocabulary)
            ids, offsets = codec.encode(batch["text"])
            starts, ends = codec.offsets(batch["text"], ids, offsets)
            yield {
                "doc_id": batch["doc_id"],
                "token_ids": to_list_array(ids.view(np.int32), offsets),
                "starts": to_list_array(starts, offsets),
                "ends": to_list_array(ends, offsets),
                "content": codec.decode(ids, offsets) if decode_again else None,
            }

    schema = f"{_ENCODED_SCHEMA}, content binary" if decode_again else _ENCODED_SCHEMA
    return map_batches(prepare_tokenizer_input(docs), encode, schema)


def _decode_partial_utf8(content: bytes) -> tuple[bytes, str, bytes]:
    head = _UTF8_CONTINUATION.match(content).group()
    text, n_consumed = codecs.utf_8_decode(content[len(head) :], "replace", False)
    return head, text, content[len(head) + n_consumed :]


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into raw ``content`` bytes and ``text``.

    A slice of a longer sequence may start or end mid-character. Those partial bytes are returned
    as ``head`` and ``tail``, so one row's tail plus the next row's head restores the character.
    Other invalid UTF-8 and null or unknown ids decode to U+FFFD. A null list is treated as empty.
    """

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "token_ids"):
            ids = batch["token_ids"]
            offsets = lengths_to_offsets(
                pc.list_value_length(ids).fill_null(0).to_numpy()
            )
            content = codec_for(vocabulary).decode(
                ids.flatten().fill_null(-1).to_numpy(), offsets
            )
            heads, texts, tails = zip(*map(_decode_partial_utf8, content.to_pylist()))
            decoded_columns = {"text": texts, "head": heads, "tail": tails}
            yield {"doc_id": batch["doc_id"], "content": content} | decoded_columns

    return map_batches(encoded.select(doc_id(), "token_ids"), decode, _DECODED_SCHEMA)
