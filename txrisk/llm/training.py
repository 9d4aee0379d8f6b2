"""Shared classifier training utilities: fold assignment, bounded sampling of labelled texts, and L-BFGS."""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    regexp_count,
    xxhash64,
)

from txrisk.llm.tasks import sanitise_text
from txrisk.storage import ScratchTable


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`; false for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled rows and total text bytes in a training sample.

    Each text counts as at least `line_bytes` per line, which also limits the number of lines.
    """

    rows: int
    text_bytes: int
    line_bytes: int = 0


@contextmanager
def labelled_sample(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits
) -> Iterator[DataFrame]:
    """Yield a deterministic sample of untruncated texts with their `label`, selected by `draw`, a hash of the ID.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1, conflicting labels and labels without
    a matching document are ignored. Texts are deduplicated per label, and any text larger than an eighth of
    the byte budget is dropped.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    hashed_labels = consistent_labels.select(
        "doc_id", col("label").cast("int"), xxhash64("doc_id").alias("draw")
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(hashed_labels.orderBy("draw").limit(bound.rows)), "doc_id")
        .groupBy(sanitise_text().alias("text"), "label")
        .agg(F.min("draw").alias("draw"))
    )
    size = greatest(
        octet_length("text"),
        regexp_count("text", lit("\n")).cast("long") * bound.line_bytes,
    )
    with ScratchTable(texts.withColumn("size", size)) as sample:
        sample = sample.filter(col("size") <= bound.text_bytes // 8)
        sizes = sample.groupBy("draw").agg(F.sum("size")).toArrow().sort_by("draw")
        over_budget = sizes[0].to_numpy()[
            np.cumsum(sizes[1].to_numpy()) > bound.text_bytes
        ]
        yield (
            sample.filter(col("draw") < int(over_budget[0]))
            if len(over_budget)
            else sample
        ).drop("size")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. BLAS would use all cores and stall while Spark keeps them busy."""
    return np.einsum("i,i", left, right)


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    steps: int = 100,
) -> np.ndarray:
    """Return the weights that minimise the convex `loss_fn`, which returns the loss and its gradient.

    Runs L-BFGS from zero weights. Stops when the loss improves by at most 1e-6 (relative, or absolute for
    losses below 1), when the line search fails, or after `steps` iterations.
    """
    weights = np.zeros(num_weights)
    loss, gradient = loss_fn(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        direction = -_inverse_hessian_product(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            step = step_size * direction
            new_loss, new_gradient = loss_fn(weights + step)
            if new_loss <= loss + 1e-4 * dot(gradient, step):
                break
        else:
            break
        if dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-6 * max(abs(loss), 1):
            break
    return weights


def _inverse_hessian_product(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(dot(gradient, gradient) ** 0.5, 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(dot(step, result) / dot(step, gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= dot(step, gradient_delta) / dot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - dot(gradient_delta, result) / dot(step, gradient_delta)
        ) * step
    return result
