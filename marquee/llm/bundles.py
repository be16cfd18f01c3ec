"""Texts gathered into bundles of a few megabytes, for work that has to see the same texts twice.

A document's bundle follows from its id. Texts travel compressed, many in a
row. What other tables know about a bundle is sent after its texts and arrives
in the same task, so nothing is looked up by document or by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: There are at least this many bundles, and more so that none has many more bytes than this.
BUNDLES, BUNDLE_BYTES = 64, 6_000_000

_ROW = pa.schema([("bundle", pa.int32()), ("kind", pa.int32()), ("place", pa.int32()), ("data", pa.binary()), ("more", pa.binary())])
ROW_DDL = "bundle int, kind int, place int, data binary, more binary"
TEXTS = 0


def bundles_for(size: int) -> int:
    """The number of bundles for texts of ``size`` bytes in all."""
    return max(BUNDLES, -(-size // BUNDLE_BYTES))


def number_of_bundles(docs: DataFrame, text_col: str = "text") -> int:
    return bundles_for(docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0)


def bundle_of(id_col: str, bundles: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(bundles)).cast("int")


def _packed(batches):
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
    held, size = [], 0

    def rows() -> Iterator[tuple]:
        table = pa.Table.from_batches(held).sort_by("bundle")
        ends = table.column("bundle").to_numpy()
        start = 0
        while start < len(ends):
            end = int(ends.searchsorted(ends[start], "right"))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as out:
                out.write_table(table.slice(start, end - start).combine_chunks())
            yield int(ends[start]), TEXTS, 0, sink.getvalue().to_pybytes(), None
            start = end

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows()), _ROW.types)], schema=_ROW)

    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            held.append(part)
            size += part.get_total_buffer_size() * part.num_rows // max(1, batch.num_rows)
            if size > 24_000_000:
                yield flushed()
                held, size = [], 0
    if held:
        yield flushed()


def packed_texts(docs: DataFrame, bundles: int) -> DataFrame:
    """Rows of :data:`ROW_DDL` with all columns of ``docs``, which has a ``doc_id``."""
    return docs.withColumn("bundle", bundle_of("doc_id", bundles)).mapInArrow(_packed, ROW_DDL)


def unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def gathered(rows: DataFrame) -> DataFrame:
    """Rows of ROW_DDL with each bundle in one task, its texts first."""
    return rows.repartition("bundle").sortWithinPartitions("bundle", "kind", "place")


def by_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table, list[tuple]]]:
    """From gathered rows, each bundle with its documents and its other rows ``(kind, place, data, more)``."""
    now, texts, others = None, [], []
    for batch in batches:
        for i in range(batch.num_rows):
            bundle, kind, place, data, more = (batch.column(c)[i].as_py() for c in range(5))
            if bundle != now and now is not None:
                if texts:
                    yield now, pa.concat_tables(texts), others
                texts, others = [], []
            now = bundle
            if kind == TEXTS:
                texts.append(unpacked(data))
            else:
                others.append((kind, place, data, more))
    if texts:
        yield now, pa.concat_tables(texts), others
