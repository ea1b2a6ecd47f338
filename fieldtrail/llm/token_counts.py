"""Token counts of whole texts, as a tokenizer file's own library gives them.

White space ends every pre-token of such a tokenizer, so a text's count is the
sum over its white-space-separated strings. Their lengths come from two tiers:
a small table of frequent strings, made once and broadcast, and a cache in each
Python worker for all others, filled by the library in batches. No string is
ever shuffled, and the counts are the same whatever the table holds.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.texts import slices

TABLE_SIZE = 50_000
TABLE_TEXTS = 4_000
CACHE_SIZE = 400_000


def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(definition: str) -> bool:
    """Whether the tokenizer keeps only matches that hold no white space, so strings count alone."""
    rules = json.loads(definition).get("pre_tokenizer") or {}
    rules = rules.get("pretokenizers", [rules])
    first = rules[0]
    pattern = first.get("pattern", {}).get("Regex", "")
    return first.get("type") == "Split" and first.get("invert") is True and first.get("behavior") == "Removed" \
        and r"[^\s" in pattern and r"\s" not in pattern.replace(r"[^\s", "")


def lengths(tokenizer, strings: list[bytes]) -> Iterable[int]:
    return map(len, tokenizer.encode_batch([s.decode() for s in strings], add_special_tokens=False))


def frequent_lengths(documents: DataFrame, definition: str, key: str, text: str, texts: int, size: int) -> dict[bytes, int]:
    """Token counts of the commonest strings in about ``texts`` texts: at most ``size`` entries.

    The texts are picked by a hash of their key, so one task gets a few thousand
    whatever the table's size. This only decides which lengths are looked up instead of computed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in slices(batches, text):
            for value in batch.column(0).to_pylist():
                seen.update((value or "").encode().split())
        common = [s for s, _ in seen.most_common(size)]
        counts = lengths(load_tokenizer(definition), common)
        yield pa.RecordBatch.from_arrays([pa.array(common, pa.binary()), pa.array(counts, pa.int64())], ["string", "length"])

    share = int(min(1.0, texts / max(1, documents.count())) * (1 << 30))
    picked = documents.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share).select(text).repartition(1)
    rows = picked.mapInArrow(count, "string binary, length long").collect()
    return {bytes(r.string): r.length for r in rows}


def count_tokens(documents: DataFrame, definition: str, *, key: str = "doc_id", text: str = "text", limit: int = 2048,
                 table_texts: int = TABLE_TEXTS, table_size: int = TABLE_SIZE, cache_size: int = CACHE_SIZE) -> DataFrame:
    """Bytes and tokens of every text, one row per input row: key, n_bytes, n_tokens, over_limit.

    ``definition`` is the JSON text of a tokenizer file. No begin, end or padding
    token is counted; special strings inside a text count as the library takes
    them. A null text counts as empty (0, 0, false); null keys and repeated rows
    are kept as they are, and other columns are not read.
    """
    if not drops_white_space(definition):
        raise ValueError("this tokenizer keeps white space, so its counts don't add up over separate strings")
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast(frequent_lengths(documents, definition, key, text, table_texts, table_size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, frequent = load_tokenizer(definition), table.value
        known = dict(frequent)
        for batch in slices(batches, text):
            texts = [(value or "").encode() for value in batch.column(1).to_pylist()]
            split = [value.split() for value in texts]
            fresh = list(set().union(*split).difference(known))
            if len(known) + len(fresh) > len(frequent) + cache_size:
                known = dict(frequent)
                fresh = list(set().union(*split).difference(known))
            for at in range(0, len(fresh), 20_000):
                part = fresh[at : at + 20_000]
                known.update(zip(part, lengths(tokenizer, part)))
            counts = np.array([sum(map(known.__getitem__, strings)) for strings in split], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(counts), pa.array(counts > limit)],
                ["key", "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
