"""Secrets in texts: fixed patterns, and a small character network for those without one.

The patterns find assignments to names such as ``password``, access keys and long hex
strings.  Other long strings are candidates too.  A convolutional network reads every
finding and candidate with the characters around it and gives the chance that it is a
secret; long ones are read in overlapping windows, and the highest chance counts.  It
learns from labelled findings; half of them are held back to calibrate its chances and to
set the threshold, which must find the asked share of the held-back secrets.  Addresses made
of plain words are no secrets, even where the network takes their words for one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.batches import ids_and_texts, text_slices, texts_of

#: Pattern, the group whose length counts, and its least length; a shorter match is dropped.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Words, host names, paths, dates and numbers: parts of letters in the case of a word, perhaps with a number, or of few digits.
HARMLESS = re.compile(r"[+/_.=-]*(?:(?:[A-Z]?[a-z]{1,20}[0-9]{0,3}|[A-Z]{1,20}|[0-9]{1,4}|[0-9]{2}T[0-9]{2})(?:[+/_.=-]+|$))+")
#: Host names and paths of plain words, in at least three parts; the parts are shorter than keys.
ADDRESS = re.compile(r"/*[a-z]{1,15}[0-9]{0,3}(?:[./][a-z]{1,15}[0-9]{0,3}){2,}/?")
#: A window has so many characters before a place in a candidate, from there on, and after these.
BEFORE, WITHIN, AFTER = 24, 40, 12
#: From one window of a long candidate to the next.
STEP = 20
#: The characters of a window that aren't the candidate's own, if it fits into one window.
AROUND = np.r_[:BEFORE, BEFORE + WITHIN : BEFORE + WITHIN + AFTER]
#: Windows that the network reads at a time.
BLOCK_WINDOWS = 1_024
RECALL = 0.98
#: Labelled findings that train the network at most.
TRAINING_FINDINGS = 8_000
FINDING_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean, chance: double>>"


def pattern_findings(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find, by start and then in the order of the patterns."""
    found = [
        (kind, *match.span())
        for kind, (pattern, group, least) in PATTERNS.items()
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return sorted(found, key=lambda finding: finding[1])


def other_candidates(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Long strings that overlap no finding; ``found`` is in order of starts."""
    spans, passed, reached = [], 0, 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while passed < len(found) and found[passed][1] < end:
            reached = max(reached, found[passed][2])
            passed += 1
        if reached <= start:
            spans.append((start, end))
    return spans


def character_codes(text: str, kind: str, start: int, end: int) -> list[bytes]:
    """The windows of a finding: 0 beyond the text or the finding, ASCII as it is, 127 for the rest.

    An assignment is shown from its value on, with its name before it.
    """
    if kind == "assign":
        start = PATTERNS[kind][0].match(text, start).start(2)
    windows = []
    for at in [*range(start, end - WITHIN, STEP), max(start, end - WITHIN)]:
        stop = min(end, at + WITHIN)
        window = text[max(0, at - BEFORE) : at].rjust(BEFORE, "\0") + text[at:stop].ljust(WITHIN, "\0") + text[stop : stop + AFTER].ljust(AFTER, "\0")
        windows.append(window.encode() if window.isascii() else bytes(min(ord(character), 127) for character in window))
    return windows


class CharacterNetwork:
    """Embedding, one convolution, the maximum over each part of the window, and a logistic output."""

    WIDTH, DIMENSIONS, FILTERS = 5, 8, 24

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.3, (128, self.DIMENSIONS))
        self.filters = random.normal(0, 0.2, (self.WIDTH * self.DIMENSIONS, self.FILTERS))
        self.output = random.normal(0, 0.1, 3 * self.FILTERS)
        self.bias, self.slope, self.shift, self.threshold = np.zeros(1), 1.0, 0.0, 2.0

    def _forward(self, codes: np.ndarray):
        embedded = self.embedding[codes]
        windows = np.lib.stride_tricks.sliding_window_view(embedded, self.WIDTH, axis=1)
        windows = windows.transpose(0, 1, 3, 2).reshape(len(codes), -1, self.WIDTH * self.DIMENSIONS)
        hidden = np.maximum(windows @ self.filters, 0)
        cuts = [0, BEFORE - self.WIDTH + 1, BEFORE + WITHIN - self.WIDTH + 1, hidden.shape[1]]
        tops = np.concatenate([cut + hidden[:, cut:end].argmax(axis=1) for cut, end in zip(cuts, cuts[1:])], axis=1)
        filters = np.tile(np.arange(self.FILTERS), 3)
        rows = np.arange(len(codes))[:, None]
        pooled = hidden[rows, tops, filters]
        return windows, tops, filters, rows, pooled, pooled @ self.output + self.bias[0]

    def train(self, codes: np.ndarray, secret: np.ndarray, rounds: int = 12, batch: int = 128, rate: float = 0.01) -> None:
        """Adam on the logistic loss, in a fixed order; half of the windows are read without what stands around."""
        random = np.random.default_rng(11)
        values = [self.embedding, self.filters, self.output, self.bias]
        means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(rounds):
            for chosen in np.array_split(random.permutation(len(codes)), -(-len(codes) // batch)):
                read = codes[chosen].copy()
                read[np.ix_(random.random(len(read)) < 0.5, AROUND)] = 0
                windows, tops, filters, rows, pooled, logit = self._forward(read)
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - secret[chosen]) / len(chosen)
                at_top = error[:, None] * self.output * (pooled > 0)
                filter_slope, window_slope = np.zeros_like(self.filters), np.zeros_like(windows)
                top_windows = windows[rows, tops]
                for k, number in enumerate(filters):
                    filter_slope[:, number] += at_top[:, k] @ top_windows[:, k]
                np.add.at(window_slope, (rows, tops), at_top[:, :, None] * self.filters.T[filters])
                by_place = window_slope.reshape(len(chosen), -1, self.WIDTH, self.DIMENSIONS)
                embedding_slope = np.zeros_like(self.embedding)
                for place in range(self.WIDTH):
                    np.add.at(embedding_slope, read[:, place : place + by_place.shape[1]], by_place[:, :, place])
                step += 1
                slopes = [embedding_slope, filter_slope, pooled.T @ error, np.array([error.sum()])]
                for value, mean, square, slope in zip(values, means, squares, slopes):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, secret: np.ndarray, recall: float) -> None:
        """Fit the chances to held-back findings, and set a threshold with the asked recall.

        It lies halfway, in log odds, between the highest such threshold and the next
        harmless finding below it: all thresholds there accept the same held-back findings,
        and secrets in surroundings that training didn't show score a little lower.
        """
        logit = self._forward(codes)[-1]
        for _ in range(200):
            error = 1 / (1 + np.exp(-np.clip(self.slope * logit + self.shift, -30, 30))) - secret
            self.slope -= 0.1 * (np.mean(error * logit) + 0.01 * (self.slope - 1))
            self.shift -= 0.1 * np.mean(error)
        odds = self.slope * logit + self.shift
        highest = np.quantile(odds[secret == 1], 1 - recall, method="lower")
        below = odds[(secret == 0) & (odds < highest)].max(initial=-30.0)
        self.threshold = float(1 / (1 + np.exp(-(highest + below) / 2)))

    def chances(self, codes: np.ndarray) -> np.ndarray:
        logits = [self._forward(codes[at : at + BLOCK_WINDOWS])[-1] for at in range(0, len(codes), BLOCK_WINDOWS)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate([np.zeros(0), *logits]) + self.shift, -30, 30)))


def train_network(findings: pd.DataFrame, recall: float = RECALL) -> CharacterNetwork:
    """Learn from labelled findings: ``codes`` (their windows as bytes) and ``secret`` (0 or 1).

    Held-back findings count with and without what stands around them, since a secret may
    have no name.  With fewer than ten findings of either label the network accepts nothing.
    """
    network = CharacterNetwork()
    secret = findings["secret"].to_numpy(float)
    if min((secret == 1).sum(), (secret == 0).sum()) < 10:
        return network
    codes = np.frombuffer(b"".join(findings["codes"]), np.uint8).reshape(len(findings), -1)
    held = np.zeros(len(findings), bool)
    for label in (0, 1):
        held[np.flatnonzero(secret == label)[::2]] = True
    network.train(codes[~held], secret[~held])
    alone = codes[held].copy()
    alone[:, AROUND] = 0
    network.calibrate(np.concatenate([codes[held], alone]), np.tile(secret[held], 2), recall)
    return network


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Findings whose label is sure: assignments and access keys are secrets, words, host names and paths aren't.

    Other strings without a pattern may be either and teach nothing.  One row for each window: ``codes``, ``secret`` and ``pick``, a hash of the window.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text in texts_of(batch):
                found = pattern_findings(text)
                rows += [(codes, 1) for finding in found if finding[0] != "hex" for codes in character_codes(text, *finding)]
                rows += [(codes, 0) for span in other_candidates(text, found) if HARMLESS.fullmatch(text, *span) for codes in character_codes(text, "network", *span)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int32())], ["codes", "secret"])

    return docs.select("text").mapInArrow(label, "codes binary, secret int").withColumn("pick", F.xxhash64("codes"))


def secret_findings(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """All findings in each of ``docs`` (doc_id, text; null is empty): doc_id and findings.

    A finding has its kind (that of its pattern, or ``network``), its span in characters
    with the end exclusive, ``base``, which tells whether a pattern found it, and its
    ``chance`` of being a secret by the network.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, tried, windows, firsts, texts = [], [], [], [], texts_of(batch)
            for number, text in enumerate(texts):
                findings = pattern_findings(text)
                others = [("network", *span) for span in other_candidates(text, findings)]
                for finding in findings + others:
                    tried.append((number, *finding))
                    firsts.append(len(windows))
                    windows += character_codes(text, *finding)
                found.append([])
            chances = network.chances(np.frombuffer(b"".join(windows), np.uint8).reshape(-1, BEFORE + WITHIN + AFTER))
            chances = np.maximum.reduceat(chances, firsts) if firsts else chances
            for (number, kind, start, end), chance in zip(tried, chances.tolist()):
                if kind != "network" or (chance >= network.threshold and not ADDRESS.fullmatch(texts[number], start, end)):
                    found[number].append({"kind": kind, "start": start, "end": end, "base": kind != "network", "chance": chance})
            rows = [sorted(findings, key=lambda finding: finding["start"]) for findings in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("chance", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "findings"])

    return ids_and_texts(docs).mapInArrow(scan, f"doc_id long, findings {FINDING_TYPE}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document, with a checksum of those found by pattern."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labelled = labelled_findings(docs).distinct()
    chosen = [labelled.where(F.col("secret") == label).orderBy("pick", "codes").limit(TRAINING_FINDINGS // 2) for label in (0, 1)]
    found = secret_findings(docs, train_network(chosen[0].union(chosen[1]).select("codes", "secret").toPandas()))
    counts = [F.expr(f"cast(size(filter(findings, f -> f.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in PATTERNS]
    joined = "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    base = F.sha2(F.expr(joined.format("filter(findings, f -> f.base)")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, F.expr(joined.format("findings")).alias("spans"))
