"""Judge urls by host and path rules, looked up in a sorted array of 64-bit digests.

The rule file holds, one after the other: the sorted xxhash64 digests of the rules, where
each rule's text ends, and the texts.  Every machine gets a copy, which its workers map into
memory and share; a batch of urls is looked up with one vectorised binary search, and a hit
counts only if the stored text is equal, so a collision of digests cannot decide a url.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, functions as F

from paymatch.llm.storage import open_folder, shared_folder

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_rules(rules: DataFrame, folder: str, name: str) -> None:
    """Write rules (host, path, verdict) as a sorted digest array into a shared folder.

    Rows come sorted from Spark and pass through one at a time, so memory does not grow with
    the list beyond the digests themselves (16 bytes a rule).  Of a rule given twice, ``block``
    wins.  Rules with a null host or path are ignored; any verdict but allow blocks.
    """
    digest = F.udf(lambda t: xxhash.xxh64_intdigest(t) - (1 << 63), "long")
    text = F.concat(F.lower("host"), F.lit("\n"), F.col("path"))
    rows = (rules.select(text.alias("text"), (F.col("verdict") == ALLOW).alias("allow")).where(F.col("text").isNotNull())
            .groupBy("text").agg(F.min(F.coalesce("allow", F.lit(False))).alias("allow"))
            .withColumn("digest", digest("text")).orderBy("digest", "text"))
    keys, ends, end = [], [], 0
    with tempfile.TemporaryFile() as texts:
        for text_, allow, key in rows.toLocalIterator():
            end += texts.write((("+" if allow else "-") + text_).encode())
            keys.append(key + (1 << 63))
            ends.append(end)
        texts.seek(0)
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(np.array([len(keys)], "<u8").tobytes() + np.array(keys, "<u8").tobytes()
                      + np.array(ends, "<u8").tobytes())
            while chunk := texts.read(1 << 20):
                out.write(chunk)


class RuleArray:
    """A mapped rule file."""

    def __init__(self, path: str):
        self._file = np.memmap(path, np.uint8, "r")
        n = int(self._file[:8].view("<u8")[0])
        self._keys = self._file[8:8 + 8 * n].view("<u8")
        self._ends = self._file[8 + 8 * n:8 + 16 * n].view("<u8")
        self._texts = self._file[8 + 16 * n:]
        #: Lengths that rule paths have: only path beginnings of these lengths are looked up.
        self._lengths = sorted({len(self._text(i).partition("\n")[2]) for i in range(n)})

    def _text(self, i: int) -> str:
        start = int(self._ends[i - 1]) if i else 0
        return self._texts[start:int(self._ends[i])].tobytes().decode()

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """Rule (without its line break) and verdict of the longest rule that fits each url."""
        rows, texts = [], []
        for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            labels = host.split(".")
            for i in range(len(labels)):
                owner = ".".join(labels[i:]) + "\n"
                for n in self._lengths:
                    if n > len(path):
                        break
                    rows.append(row)
                    texts.append(owner + path[:n])
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), "<u8", len(texts))
        at = np.searchsorted(self._keys, digests)
        hits = np.flatnonzero(self._keys[np.minimum(at, len(self._keys) - 1)] == digests) if len(self._keys) else []
        best: list[tuple[str, str] | None] = [None] * len(hosts)
        for hit in hits:
            row, text, i = rows[hit], texts[hit], int(at[hit])
            while i < len(self._keys) and self._keys[i] == digests[hit]:  # rules may share a digest
                stored = self._text(i)
                if stored[1:] == text:
                    rule = text.replace("\n", "")
                    if best[row] is None or len(rule) > len(best[row][0]):
                        best[row] = rule, ALLOW if stored[0] == "+" else BLOCK
                    break
                i += 1
        return best


@functools.cache
def _mapped(name: str) -> RuleArray:
    return RuleArray(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    A rule (host, path, verdict) fits its host and all subdomains if the url's path starts with
    the rule's; the longest rule wins, and of equally long ones that of the longer host.  A url
    that no rule fits gets a null rule and the verdict ``otherwise``; so do a null url and one
    without ``://``, whose host and path are empty.  Existing columns of these names are
    replaced, others and repeated rows pass through; with no rules every url gets ``otherwise``.
    """
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    folder = shared_folder(pages.sparkSession, "url-rules")  # where late executors find it too
    write_rules(rules, folder, name)
    pages.sparkSession.sparkContext.addFile(f"{folder}/{name}")

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = _mapped(name).longest(hosts.tolist(), paths.tolist())
            yield pd.DataFrame([f or (None, otherwise) for f in found], columns=["rule", "verdict"], dtype=object)

    source = F.col(f"`{url}`")
    judgement = "__judgement"
    columns = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*columns, host_of(source).alias("host"), path_of(source).alias("path"))
            .withColumn(judgement, judged("host", "path"))
            .select(*columns, "host", "path", f"{judgement}.rule", f"{judgement}.verdict"))
