"""Extraction of cards (repeated elements with named text fields) from a table of HTML pages."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from staymart.operators.sizes import ensure_parallelism
from staymart.schemas import STRING, build_schema
from staymart.sources import markup
from staymart.sources.markup import TokenizedPage, Selector, TagCache

# Serialize the parser module with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Spark sends Python 10,000 rows per Arrow batch. This chunk size caps a batch at 5 MB of HTML.
CHUNK_BYTES = 512

# A task holds parsed tags and cards in memory for this many chunks, plus at most one page.
CHUNKS_PER_PARSE = 1024 * 1024 // CHUNK_BYTES


def with_cards(
    pages_df: DataFrame, card: Selector, fields: Mapping[str, Selector]
) -> DataFrame:
    """Replace the ``html`` column with ``cards``, an array with one struct of fields per card.

    The result has one row per page, so counting or sampling a page's cards needs no shuffle.
    """
    card_type = build_schema(**dict.fromkeys(fields, STRING))
    schema = build_schema(*pages_df.drop("html").schema, cards=ArrayType(card_type))
    return split_into_chunks(ensure_parallelism(pages_df)).mapInArrow(
        make_card_reader(card, fields, schema), schema
    )


def split_into_chunks(pages_df: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per UTF-8 chunk. Shuffling would break page reassembly.

    Only a page's last chunk is shorter than ``CHUNK_BYTES`` and has the other columns populated.
    """

    def chunk_html(html: Column) -> Column:
        starts = sequence(lit(1), length(html) + 1, lit(CHUNK_BYTES))
        return transform(starts, lambda start: substring(html, start, CHUNK_BYTES))

    # Bind the page to a lambda argument to read it once; a column would be copied for each chunk.
    chunks = transform(array(coalesce("html", lit("")).cast("binary")), chunk_html)[0]
    is_last = length("html") < CHUNK_BYTES
    page_cols = [
        when(is_last, col(name)).alias(name) for name in pages_df.drop("html").columns
    ]
    return pages_df.withColumn("html", explode(chunks)).select(*page_cols, "html")


def make_card_reader(
    card: Selector, fields: Mapping[str, Selector], output_schema: StructType
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that yields cards a few pages at a time at any batch size."""
    selectors = list(fields.values())
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    def parse_complete_pages(
        chunks: pa.RecordBatch, page_buffer: bytearray
    ) -> pa.RecordBatch:
        tag_cache = TagCache()
        cards = []
        last_chunk_indices = []
        for idx, html in enumerate(chunks["html"].to_pylist()):
            page_buffer.extend(html)
            if len(html) < CHUNK_BYTES:
                cards.append(
                    TokenizedPage(page_buffer.decode(), tag_cache).cards(
                        card, selectors
                    )
                )
                last_chunk_indices.append(idx)
                page_buffer.clear()
        pages = chunks.take(pa.array(last_chunk_indices, pa.int32()))
        pages = pages.append_column("cards", pa.array(cards, arrow_type)).drop_columns(
            "html"
        )
        output_fields = [
            field.with_nullable(output_schema[field.name].nullable)
            for field in pages.schema
        ]
        return pa.record_batch(pages.columns, schema=pa.schema(output_fields))

    def read_cards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_buffer = bytearray()
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNKS_PER_PARSE):
                yield parse_complete_pages(
                    batch.slice(start, CHUNKS_PER_PARSE), page_buffer
                )

    return read_cards


def explode_cards(pages_df: DataFrame) -> DataFrame:
    """Return one row per card with the page's other columns, ``card_pos`` and the card fields."""
    exploded_df = pages_df.select("*", posexplode("cards").alias("card_pos", "card"))
    return exploded_df.select("*", "card.*").drop("cards", "card")
