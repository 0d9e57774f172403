"""Tell a text's language by which language's sample helps most to compress it.

For each language a bounded sample of labelled texts becomes a Zstandard raw-content
dictionary. A text, in lower case, is compressed with every dictionary in turn; the language with the
smallest result wins. Long texts are compressed in blocks, all of them, so that the
dictionary and not the text's own beginning decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BLOCK = 1024
#: Predictions whose score exceeds that of a tie by less are too close to call.
MIN_MARGIN = 0.0005


def language_samples(labelled: DataFrame, rows_per_language: int = 400, bytes_per_language: int = 110_000) -> dict[str, bytes]:
    """Sample text per language from ``text, lang``: at most so many rows and so many bytes of each.

    Rows are drawn by a hash of their text. Rows without text or language are left out.
    The most frequent language comes first.
    """
    rows = labelled.where("lang is not null and length(text) > 0")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    drawn = (
        rows.select("lang", F.substring("text", 1, bytes_per_language).alias("text"))
        .withColumn("n", F.row_number().over(by_hash))
        .where(F.col("n") <= rows_per_language)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("n", "text"))).alias("rows"))
        .select("lang", F.substring(F.array_join("rows.text", "\n"), 1, bytes_per_language).alias("text"))
    )
    counted = drawn.join(rows.groupBy("lang").count(), "lang").orderBy(F.desc("count"), "lang")
    return {r.lang: r.text.lower().encode()[:bytes_per_language] for r in counted.collect()}


def _blocks(text: str) -> list[bytes]:
    raw = text.lower().encode()
    return [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]


def predict_languages(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, lang_pred, score, accepted``.

    ``score`` is the runner-up's share of the two smallest results' bytes, which lies
    between 0 and 1: 0.5 for a tie, which goes to the first language, higher for a wider margin. A prediction whose score
    exceeds 0.5 by less than ``min_margin`` is not accepted. A text that is null or has
    no letters is ``und`` with score 0 and not accepted, and so is every text if there
    are no samples.
    """
    languages = list(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard as zstd

        packers = []
        for name in languages:
            held = zstd.ZstdCompressionDict(samples[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            packers.append(zstd.ZstdCompressor(level=6, dict_data=held, write_content_size=False, write_dict_id=False))
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                if not languages or text is None or not LETTER.search(text):
                    found.append((UNKNOWN, 0.0))
                    continue
                blocks = _blocks(text)
                sizes = np.array([sum(len(p.compress(b)) for b in blocks) for p in packers])
                best = int(sizes.argmin())
                rest = np.delete(sizes, best).min() if len(sizes) > 1 else 2 * sizes[best]
                found.append((languages[best], float(rest / (rest + sizes[best]))))
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double").withColumn(
        "accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") - 0.5 >= min_margin)
    )
