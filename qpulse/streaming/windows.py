"""Live progressive window aggregates per optimizer run.

Messages are keyed by ``(experiment_id, window_start)`` where the window is the
60 s arrival window of ``received_at``. Each key's state holds running sums,
the minimum energy and the counts; one snapshot is emitted per message in
``seq`` order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from qpulse.functions.columns import window_start

SNAPSHOT = (
    "seq long, experiment_id string, window_start timestamp, window_size_s int, iteration_count int, "
    "avg_energy double, best_energy double, avg_quantum_time_s double, avg_classical_time_s double, "
    "quantum_classical_ratio double, retry_count long, circuit_breaker_trips long"
)
WINDOW_STATE = "n long, sum_e double, min_e double, sum_q double, sum_c double, retries long, trips long"


def window_processor(size_s: int = 60):
    def run(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        batch = [f for f in frames if len(f)]
        if not batch:
            return
        n, sum_e, min_e, sum_q, sum_c, retries, trips = state.get if state.exists else (0, 0.0, None, 0.0, 0.0, 0, 0)
        rows = pd.concat(batch).sort_values("seq", kind="stable")
        out = []
        for r in rows.itertuples(index=False):
            n += 1
            sum_e += float(r.energy)
            min_e = float(r.energy) if min_e is None else min(min_e, float(r.energy))
            sum_q += float(r.quantum_time_s)
            sum_c += float(r.classical_time_s)
            retries += int(r.retry_count)
            trips += int(r.circuit_breaker_trips)
            avg_q, avg_c = sum_q / n, sum_c / n
            out.append(
                (r.seq, r.experiment_id, r.window_start, size_s, n, sum_e / n, min_e, avg_q, avg_c,
                 avg_q / avg_c if avg_c > 0 else 0.0, retries, trips)
            )
        state.update((n, sum_e, min_e, sum_q, sum_c, retries, trips))
        yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in SNAPSHOT.split(", ")])

    return run


def vqe_window_stream(usable: DataFrame, size_s: int = 60) -> DataFrame:
    """One snapshot per usable message over its run's arrival window so far.

    There is no watermark, so late messages are never filtered out; a window's
    few sums stay in the state store for them.
    """
    d = usable.withColumn("window_start", window_start("received_at", size_s)).withColumn("ws_us", F.unix_micros("window_start"))
    d = (
        d.select(
            "seq", "experiment_id", "received_at", "window_start", "ws_us", "energy", "quantum_time_s",
            "classical_time_s", "retry_count", "circuit_breaker_trips",
        )
    )
    return d.groupBy("experiment_id", "window_start").applyInPandasWithState(
        window_processor(size_s), SNAPSHOT, WINDOW_STATE, "append", GroupStateTimeout.NoTimeout
    )
