"""Support vector machines that learn side by side: each pass over the rows serves all of them.

Rows are ``(part, label, features)``, with labels 0 and 1.  A machine is given by its penalty ``C`` and the part that it must not
see.  It minimises the mean hinge loss plus ``|w|^2 / (2 C n)`` over the rows of all other parts; the corner of the hinge is
rounded off over ``CORNER`` to either side.  Tasks work out kernel features block by block and send back only sums of losses
and gradients, so nothing is stored that is wider than the input.

Kernel features vary a millionfold in size between directions, which plain gradient steps take hundreds of passes to even
out.  Steps are therefore scaled by the features' second moments, estimated from ``SCALE_ROWS`` rows.  That estimate decides how
many steps are needed, not where they lead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import output_path
from quarry.sources.tables import write_table

CORNER = 0.1
SCALE_ROWS = 20_000
BLOCK_ROWS = 512  # rows whose kernel features a task holds at once, so that they stay in the processor's cache
TASK_ROWS = 20_000  # least rows worth a task of their own
TOLERANCE = 1e-6  # least relative gain of a step that is worth another one
MEMORY = 20  # steps from which the curvature is learnt

FeatureMap = Callable[[np.ndarray], np.ndarray]


def fourier_map(w: np.ndarray, b: np.ndarray) -> FeatureMap:
    """``sqrt(2 / D) cos(x W + b)`` for each row."""
    w, b, scale = w.astype(np.float32), b.astype(np.float32), np.float32(np.sqrt(2.0 / w.shape[1]))

    def features(x: np.ndarray) -> np.ndarray:
        z = x @ w
        z += b
        np.cos(z, out=z)
        z *= scale
        return z

    return features


def stored_rows(rows: DataFrame) -> DataFrame:
    """``rows`` as a written table, dealt evenly over as many tasks as are worth it."""
    tasks = min(-(-rows.count() // TASK_ROWS), 4 * rows.sparkSession.sparkContext.defaultParallelism)
    return write_table(rows.repartition(max(tasks, 1)), output_path(rows.sparkSession, "machine_rows"))


def _with_constant(x: np.ndarray, kernel: FeatureMap | None) -> np.ndarray:
    z = kernel(x) if kernel else x
    return np.hstack([z, np.ones((len(z), 1), np.float32)])


def _blocks(batches: Iterator[pa.RecordBatch], kernel: FeatureMap | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Part, label and kernel features with a constant, a block of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part, label, x = batch.slice(start, BLOCK_ROWS).columns
            part, label, x = (c.to_numpy(zero_copy_only=False) for c in (part, label, x.flatten()))
            if not (np.isin(label, (0, 1)).all() and np.isfinite(x).all()):
                raise ValueError("labels must be 0 or 1, and features finite numbers")
            yield part, label, _with_constant(x.reshape(len(part), -1).astype(np.float32), kernel)


def losses(rows: DataFrame, held: np.ndarray, weights: np.ndarray, kernel: FeatureMap | None) -> tuple[np.ndarray, np.ndarray]:
    """Summed loss of each machine, a column of ``weights``, over the rows outside its held part, and its gradient."""
    columns = weights.astype(np.float32)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + len(columns), len(held)))
        for part, label, z in _blocks(batches, kernel):
            sign = np.where(label == 1, 1, -1).astype(np.float32)[:, None]
            short = 1 - sign * (z @ columns)
            slope = np.clip((short + CORNER) / (2 * CORNER), 0, 1) * (part[:, None] != held)
            # half the slope's square within the corner, the whole shortfall beyond it
            total[0] += (slope * np.where(short < CORNER, (short + CORNER) / 2, short)).sum(axis=0, dtype=np.float64)
            total[1:] -= z.T @ (slope * sign).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    found = rows.mapInArrow(sums, "sums binary").collect()
    total = sum(np.frombuffer(r.sums).reshape(-1, len(held)) for r in found)
    return total[0], total[1:]


class Descent:
    """Steps of one machine towards its least loss; ``at`` is the next point whose loss and gradient it must be told."""

    def __init__(self, moments: tuple[np.ndarray, np.ndarray], penalty: float, most: int):
        spread, self.axes = moments
        self.scale = 1 / (np.maximum(spread, 0) + penalty)
        self.penalty, self.left = penalty, most
        self.at = self.best = np.zeros(len(spread))
        self.loss, self.slope, self.step, self.size = np.inf, None, None, 1.0
        self.past: list[tuple[np.ndarray, np.ndarray]] = []

    def tell(self, loss: float, slope: np.ndarray) -> None:
        own = np.append(self.at[:-1], 0.0)  # the constant is free
        loss, slope = loss + self.penalty * (own @ own) / 2, slope + self.penalty * own
        if self.step is not None and loss > self.loss + 1e-4 * self.size * (self.slope @ self.step):
            self.size /= 2
            self.left = self.left if self.size > 1e-4 else 0
        else:
            if self.step is not None:
                moved, turned = self.at - self.best, slope - self.slope
                if moved @ turned > 0:
                    self.past = [*self.past, (moved, turned)][-MEMORY:]
                self.left = self.left - 1 if self.loss - loss > TOLERANCE * loss else 0
            self.best, self.loss, self.slope, self.size = self.at, loss, slope, 1.0
            self.step = -self._scaled(slope)
        self.at = self.best + self.size * self.step

    def _scaled(self, slope: np.ndarray) -> np.ndarray:
        """The slope times the inverse curvature, as far as it is known (limited-memory BFGS)."""
        rescaled = lambda v: self.axes @ (self.scale * (self.axes.T @ v))
        shares = []
        for moved, turned in reversed(self.past):
            shares.append(moved @ slope / (moved @ turned))
            slope = slope - shares[-1] * turned
        out = rescaled(slope)
        if self.past:
            moved, turned = self.past[-1]
            out *= moved @ turned / (turned @ rescaled(turned))
        for (moved, turned), share in zip(self.past, reversed(shares)):
            out = out + moved * (share - turned @ out / (moved @ turned))
        return out


def fit_machines(rows: DataFrame, machines: Sequence[tuple[float, int]], kernel: FeatureMap | None = None, most: int = 100) -> np.ndarray:
    """One column of weights, the constant last, for each ``(C, held part)``; ``rows`` are ``stored_rows``."""
    sizes = dict(map(tuple, rows.groupBy("part").count().collect()))
    n = np.array([sum(sizes.values()) - sizes.get(held, 0) for _, held in machines])
    some = rows.select("features").sample(min(1.0, SCALE_ROWS / sum(sizes.values())), 1).collect()
    z = _with_constant(np.array([r.features for r in some], np.float32), kernel)
    moments = np.linalg.eigh((z.T @ z).astype(np.float64) / len(z))
    runs = [Descent(moments, 1 / (c * int(seen)), most) for (c, _), seen in zip(machines, n)]
    held = np.array([part for _, part in machines])
    while (active := [i for i, run in enumerate(runs) if run.left]):
        loss, slope = losses(rows, held[active], np.stack([runs[i].at for i in active], axis=1), kernel)
        for k, i in enumerate(active):
            runs[i].tell(loss[k] / n[i], slope[:, k] / n[i])
    return np.stack([run.best for run in runs], axis=1)


def machine_hits(rows: DataFrame, weights: np.ndarray, kernel: FeatureMap | None = None) -> DataFrame:
    """``(part, machine, rows, hits)``: how many rows of each part every machine tells right."""
    columns = weights.astype(np.float32)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, label, z in _blocks(batches, kernel):
            right = (z @ columns > 0) == (label == 1)[:, None]
            for p in np.unique(part):
                own = right[part == p]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p] * own.shape[1], pa.int32()), "machine": pa.array(range(own.shape[1]), pa.int32()),
                    "rows": pa.array([len(own)] * own.shape[1], pa.int64()), "hits": pa.array(own.sum(axis=0), pa.int64())})

    found = rows.mapInArrow(hits, "part int, machine int, rows long, hits long")
    return found.groupBy("part", "machine").agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
