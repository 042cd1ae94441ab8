"""Filtering addresses by rules for hosts and paths, looked up in a sorted digest array.

A rule names a host and the beginning of a path, such as ``example.com/en/``, and
holds for the host and all its subdomains.  Lists of such rules grow to many
millions, so they are kept in a file of sorted 64-bit xxhash keys that every worker
maps into memory.  An address is looked up under each of its host's endings with
each length of path that a rule has, all addresses of a batch at once by binary
search; a found key counts only if the rule's stored text is the same.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, and host with the beginning of the path.
DEFAULT_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def url_part(url: Column, part: int) -> Column:
    """The host (1) or path (2) of an address; empty if it is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


class DigestArray:
    """Rules as files: sorted keys, where each rule's text starts, the texts, and the verdicts."""

    FILES = ("keys", "starts", "texts", "blocks", "path_lengths")

    def __init__(self, files: list[str]):
        self.keys, self.starts, self.texts, self.blocks, self.path_lengths = (np.load(file, mmap_mode="r") for file in files)

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], files: list[str]) -> None:
        """Store the rules; of two rules with one text the last holds."""
        verdicts = {text: verdict for verdict, text in rules}
        ordered = sorted((xxhash.xxh64_intdigest(text), text.encode()) for text in verdicts)
        starts = np.cumsum([0, *(len(text) for _, text in ordered)])
        lengths = sorted({len(text) - text.index("/") for text in verdicts})
        columns = {
            "keys": np.array([key for key, _ in ordered], np.uint64),
            "starts": starts,
            "texts": np.frombuffer(b"".join(text for _, text in ordered), np.uint8),
            "blocks": np.array([verdicts[text.decode()] == "block" for _, text in ordered], bool),
            "path_lengths": np.array(lengths, np.int64),
        }
        for name, file in zip(DigestArray.FILES, files):
            np.save(file, columns[name])

    def text(self, place: int) -> str:
        return self.texts[self.starts[place] : self.starts[place + 1]].tobytes().decode()

    def find(self, texts: list[str]) -> np.ndarray:
        """The place of each text, -1 where it isn't stored."""
        keys = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
        first, end = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        found = np.full(len(texts), -1)
        for i in np.flatnonzero(first < end).tolist():
            found[i] = next((place for place in range(first[i], end[i]) if self.text(place) == texts[i]), -1)
        return found


def _candidates(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """What a rule for this address may look like, longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    found = [ending + path[:length] for ending in hosts for length in path_lengths if length <= len(path)]
    return sorted(found, key=len, reverse=True)


def url_verdicts(pages: DataFrame, rules: Iterable[tuple[str, str]] = DEFAULT_RULES, otherwise: str = "allow") -> DataFrame:
    """Judge the addresses of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    The longest rule that fits decides; an address without one gets ``otherwise``.
    A host with a port fits no rule that doesn't name the port.
    """
    names = [f"url-rules-{uuid.uuid4().hex}-{name}.npy" for name in DigestArray.FILES]
    files = [os.path.join(SparkFiles.getRootDirectory(), name) for name in names]
    DigestArray.write(rules, files)
    for file in files:
        pages.sparkSession.sparkContext.addFile(file)

    def judge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stored = DigestArray([SparkFiles.get(name) for name in names])
        lengths = stored.path_lengths.tolist()
        for frame in frames:
            tried = [_candidates(host, path, lengths) for host, path in zip(frame["host"], frame["path"])]
            row = np.repeat(np.arange(len(frame)), list(map(len, tried)))
            found = stored.find([text for texts in tried for text in texts])
            hit = np.flatnonzero(found >= 0)
            rows, first = np.unique(row[hit], return_index=True)
            rule, verdict = np.full(len(frame), None, object), np.full(len(frame), otherwise, object)
            rule[rows] = [stored.text(place) for place in found[hit][first]]
            verdict[rows] = np.where(stored.blocks[found[hit][first]], "block", "allow")
            yield frame.assign(rule=rule, verdict=verdict)

    lowered = F.translate(url_part(F.col("url"), 1), ascii_uppercase, ascii_lowercase)
    parts = pages.select(F.col("page_id").cast("long"), lowered.alias("host"), url_part(F.col("url"), 2).alias("path"))
    return parts.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return url_verdicts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
