"""Small test corpora. All text defined here is synthetic."""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key score rank ids start length root ends cut_id label count n_tokens tile list part row"
    " passages kept component_id n_shingles target background pair query_id _hash _rank"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   words ",
    "a\x00b \u00a0 c\u2003d\x1ce\x85f",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ e\u0301 \u0301",
    "▁marked▁▁text ▁",
    "漢字かな交じり文🙂👩\u200d👩\u200d👧 𝔘𝔫𝔦 \ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|> it's 3.14159, isn't it?!",
    "x" + " " * 77 + "y\r\n);\r\n" + "-" * 101,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs from seed to seed."""
    rng = random.Random(seed)
    syllables = "an er in th on re st ou ble tion ing ly ed ma ko vi".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def tokenize_words(text: str | None) -> list[bytes]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs and add `CLASHING_COLUMNS`."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_clashing_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def load_sample_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(
        os.path.join(data_dir, "documents.parquet"), columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


def make_edge_case_rows(first_id: int = 10**6) -> list[tuple]:
    """Return rows for `EDGE_CASE_TEXTS`, two very long texts, a duplicate row and a null ID."""
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(99, 60_000)), "a" * 30_001]
    return [
        *enumerate(texts, first_id),
        (-5, "said twice"),
        (-5, "said twice"),
        (None, "no id"),
    ]


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))
