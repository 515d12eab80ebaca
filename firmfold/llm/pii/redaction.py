"""Detect and redact PII in the full text of every document in a corpus."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, xxhash64

from firmfold.llm.arrays import lengths_to_offsets, sigmoid, unpack
from firmfold.llm.pii.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    find_precision_threshold,
)
from firmfold.llm.pii.candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    features,
    find_candidate_spans,
)
from firmfold.llm.tasks import annotate, bounded_sample, share

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, chance: double>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "chance": pa.float64(),
    }
)
_SAMPLES_SCHEMA = "array<struct<kind: string, label: boolean, features: binary>>"
_SAMPLE_TYPE = pa.struct(
    {"kind": pa.string(), "label": pa.bool_(), "features": pa.binary()}
)


class Finding(NamedTuple):
    """A detected span. `chance` is its calibrated PII probability, or None for a base span."""

    kind: str
    start: int
    end: int
    chance: float | None


@dataclass(frozen=True)
class Redactor:
    """Redacts PII using a calibrated boosted-tree span classifier with per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        *,
        precision: float = 0.95,
        max_candidates: int = 50_000,
        trees: int = 60,
        depth: int = 5,
    ) -> "Redactor":
        """Train on texts whose `spans` (kind, start, end) label all of their PII.

        A candidate is positive if it exactly matches a labeled span; null spans mean no PII. At
        most `max_candidates` are sampled by hash. Candidates from a quarter of the texts are held
        out to calibrate the probabilities and tune each kind's threshold to the target `precision`.
        A kind with no held-out positives is never predicted, so with no training examples only
        base spans are detected.
        """
        texts_df = labeled_df.select("text", "spans")
        features_df = annotate(
            texts_df, _label_candidates, f"samples {_SAMPLES_SCHEMA}", col("spans")
        )
        candidates_df = features_df.select(
            xxhash64("text").alias("draw"), inline("samples")
        )
        dataset = bounded_sample(candidates_df, max_candidates).toArrow()
        held_out = dataset["draw"].to_numpy() % 4 == 0
        if held_out.all():
            return cls(
                BoostedTrees(*np.zeros((3, 0, 1))),
                (1.0, 0.0),
                dict.fromkeys(KINDS, 1.0),
            )

        samples = unpack(dataset["features"], np.float32)[0].reshape(len(dataset), -1)
        labels, kinds = (
            dataset["label"].to_numpy(),
            dataset["kind"].to_numpy()[held_out],
        )
        model = BoostedTrees.fit(samples[~held_out], labels[~held_out], trees, depth)
        margins, labels = model.margins(samples[held_out]), labels[held_out]
        slope, intercept = fit_platt_scaling(margins, labels)
        probs = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: find_precision_threshold(
                probs[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(model, (slope, intercept), thresholds)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add the detected PII `spans` and a `redacted_text` with each span replaced by [KIND].

        Spans are (kind, start, end, chance) with code point offsets, sorted by kind in `KINDS`
        order and then by start. Base spans are always kept and have a null `chance`. Among
        overlapping candidates above their thresholds, the most probable is kept; ties go to the
        longer span, then the earlier one. Spans that still overlap are merged into one placeholder
        with the kind of the first.

        Null or empty text has no spans and is left unchanged. All rows are preserved, and existing
        columns with the output names are overwritten.
        """
        model = share(docs.sparkSession, self)
        schema = f"spans {_SPANS_SCHEMA}, redacted_text string"
        annotated_df = annotate(docs, lambda texts: model.value.search(texts), schema)
        return annotated_df.withColumn(
            "redacted_text", coalesce("redacted_text", "text")
        )

    def search(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return `spans` and `redacted_text` (null if no PII is found) for a batch of texts."""
        findings_by_text = defaultdict(list)
        accepted_by_text = defaultdict(list)
        candidates, samples = [], []
        for text_idx, span, sample in _scan(texts):
            if sample is None:
                findings_by_text[text_idx].append(Finding(*span, None))
            else:
                candidates.append((text_idx, span))
                samples.append(sample)
        slope, intercept = self.calibration
        margins = self.trees.margins(np.stack(samples)) if samples else np.zeros(0)
        probs = sigmoid(slope * margins + intercept)
        for (text_idx, span), prob in zip(candidates, probs, strict=True):
            if prob > self.thresholds[span.kind]:
                accepted_by_text[text_idx].append(Finding(*span, float(prob)))
        for text_idx, findings in accepted_by_text.items():
            findings_by_text[text_idx] += _resolve_overlaps(findings)

        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for text_idx, findings in findings_by_text.items():
            spans[text_idx] = sorted(
                findings, key=lambda f: (KINDS.index(f.kind), f.start, f.end)
            )
            redacted[text_idx] = _redact_text(texts[text_idx].as_py(), findings)
        return {
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            "redacted_text": pa.array(redacted, pa.string()),
        }


def _scan(texts: pa.Array) -> Iterator[tuple[int, Span, np.ndarray | None]]:
    """Yield (text index, span, features) for each span; features are None for base spans.

    Only lines that match the prefilter are converted to Python strings.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = offsets[:-1] - offsets[lines_by_text.offsets.to_numpy()[text_indices]]
    for i in pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).to_pylist():
        line, text_idx, offset = lines[i].as_py(), int(text_indices[i]), int(offsets[i])
        base_spans = find_base_spans(line)
        candidates = [
            (span, np.array(features(line, span), np.float32))
            for span in find_candidate_spans(line, base_spans)
        ]
        for (kind, start, end), sample in [
            (span, None) for span in base_spans
        ] + candidates:
            yield text_idx, Span(kind, offset + start, offset + end), sample


def _label_candidates(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
    labeled_spans = [
        {
            Span(span["kind"], span["start"], span["end"])
            for span in text_spans or []
            if span
        }
        for text_spans in spans.to_pylist()
    ]
    samples = [[] for _ in labeled_spans]
    for text_idx, span, sample in _scan(texts):
        if sample is not None:
            samples[text_idx].append(
                (span.kind, span in labeled_spans[text_idx], sample.tobytes())
            )
    return {"samples": pa.array(samples, pa.list_(_SAMPLE_TYPE))}


def _resolve_overlaps(findings: list[Finding]) -> list[Finding]:
    selected: list[Finding] = []
    for finding in sorted(
        findings, key=lambda f: (-f.chance, f.start - f.end, f.start)
    ):
        position = bisect_left(selected, finding.end, key=attrgetter("start"))
        if not position or selected[position - 1].end <= finding.start:
            selected.insert(position, finding)
    return selected


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(findings, key=lambda f: (f.start, -f.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
