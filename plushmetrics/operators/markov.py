"""Removal effects of a first-order Markov chain over marketing channels.

The chain is estimated from transition counts between states: 'start', each
channel, and the absorbing states 'conversion' and 'null'.  The count table
has at most (channels + 1) x (channels + 2) rows, whatever the traffic, so
it is solved in one pandas task with numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

START, CONVERSION, NULL = "start", "conversion", "null"


def conversion_probability(counts: dict[tuple[str, str], float], transient: list[str],
                           removed: str | None = None) -> float:
    """Probability of reaching 'conversion' from 'start'.

    With ``removed``, every transition into that channel goes to 'null' instead.
    """
    index = {s: i for i, s in enumerate(transient)}
    n = len(transient)
    q = np.zeros((n, n))
    r = np.zeros(n)
    totals = np.zeros(n)
    for (src, dst), c in counts.items():
        if src in index:
            totals[index[src]] += c
    for (src, dst), c in counts.items():
        if src not in index or totals[index[src]] == 0:
            continue
        p = c / totals[index[src]]
        if dst == removed:
            continue
        if dst == CONVERSION:
            r[index[src]] += p
        elif dst in index:
            q[index[src], index[dst]] += p
    solution, *_ = np.linalg.lstsq(np.eye(n) - q, r, rcond=None)
    return float(solution[index[START]])


def removal_effects(pdf: pd.DataFrame) -> pd.DataFrame:
    """From rows (from_state, to_state, transitions), one row per channel:
    channel, removal_effect, attributed_orders."""
    counts = {(f, t): float(c) for f, t, c in zip(pdf["from_state"], pdf["to_state"], pdf["transitions"])}
    channels = sorted({s for pair in counts for s in pair} - {START, CONVERSION, NULL})
    transient = [START] + channels
    conversions = sum(c for (_, t), c in counts.items() if t == CONVERSION)
    base = conversion_probability(counts, transient)
    effects = {}
    for ch in channels:
        effects[ch] = (base - conversion_probability(counts, transient, removed=ch)) / base if base > 0 else 0.0
    total_effect = sum(effects.values())
    rows = [(ch, effects[ch], conversions * effects[ch] / total_effect if total_effect > 0 else 0.0)
            for ch in channels]
    return pd.DataFrame(rows, columns=["channel", "removal_effect", "attributed_orders"])
