"""Count a SentencePiece model's tokens from pre-token frequencies.

A BPE model whose pieces have the word mark only at their start never joins symbols
across the start of a run of spaces. A text's token count is then the sum of the counts
of its pre-tokens: a run of spaces with what follows up to the next one. Each task cuts
a batch of whole texts into pre-tokens, has the model encode every distinct one once,
joins those counts to the occurrences and adds them up for each document. The table is
read once and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.words import pieces, text_bytes

MARK = "▁"
SPACE = 0x20


def _checked(model: bytes):
    import sentencepiece as sp

    loaded = sp.SentencePieceProcessor(model_proto=model)
    for i in range(loaded.get_piece_size()):
        if MARK in loaded.id_to_piece(i).lstrip(MARK):
            raise ValueError("the model has pieces that go on after a space, so counts of pre-tokens don't add up")
    for sample in ("a  b", "Ａ ①\tb"):
        if loaded.decode(loaded.encode(sample)) != sample:
            raise ValueError("the model changes texts before it splits them, so pre-tokens can't be cut from the text")
    return loaded


def count_batch(model, texts: pa.Array) -> np.ndarray:
    """The number of tokens of each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pc.replace_substring(texts, MARK, " "), pa.scalar(" ", pa.large_string()))
    data, bounds = text_bytes(spaced)
    if not len(data):
        return np.zeros(len(texts), np.int64)
    space = data == SPACE
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins)
    cut = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data))
    coded = cut.dictionary_encode()
    # The model puts one space before whatever it encodes, which stands for the first one here.
    distinct = [x[1:] for x in coded.dictionary.to_pylist()]
    counts = np.zeros(len(distinct), np.int64)
    for i in range(0, len(distinct), 50_000):
        counts[i : i + 50_000] = [len(x) for x in model.encode(distinct[i : i + 50_000], num_threads=1)]
    counts[[i for i, x in enumerate(distinct) if not x]] = 1
    totals = np.add.reduceat(counts[coded.indices.to_numpy()], np.searchsorted(starts, bounds[:-1]))
    return np.where(pc.binary_length(texts).to_numpy() > 0, totals, 0)


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``model`` is the content of a SentencePiece BPE model file; begin and end tokens are
    not counted. A null text counts as empty and has no tokens. Models whose tokens can
    cross pre-tokens, or that normalise texts, are refused.
    """
    _checked(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece as sp

        loaded = sp.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for part in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(count_batch(loaded, part.column("text")))], ["doc_id", "n_bytes", "n_tokens"])

    given = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    )
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
