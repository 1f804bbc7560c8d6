"""A plain-loop DSGD written straight from the update rule, to test the Spark fit against."""

from __future__ import annotations

import numpy as np


def dsgd(rows, start_w, start_h, rank, d, epochs, beta, reg, first_epoch=0, strata=None,
         tau0=100.0):
    """``rows``: (row_id, col_id, value) in visiting order. Returns (w, h) dicts."""
    t = len(rows)
    n = max(r[0] for r in rows) + 1
    m = max(r[1] for r in rows) + 1
    ni, nj = {}, {}
    for i, j, _ in rows:
        ni[i] = ni.get(i, 0) + 1
        nj[j] = nj.get(j, 0) + 1
    w = {k: np.array(v, float) for k, v in start_w.items()}
    h = {k: np.array(v, float) for k, v in start_h.items()}
    for i in ni:
        w.setdefault(i, np.zeros(rank))
    for j in nj:
        h.setdefault(j, np.zeros(rank))
    rbs, cbs = -(-n // d), -(-m // d)
    for e in range(first_epoch, first_epoch + epochs):
        for s in (strata if strata is not None else range(d)):
            base = e * t + (t * s) // d
            for b in range(d):
                block = [r for r in rows if r[0] // rbs == b and (r[0] // rbs - r[1] // cbs) % d == s]
                for p, (i, j, v) in enumerate(block):
                    eps = (tau0 + base + p) ** -beta
                    wi, hj = w[i], h[j]
                    err = v - wi @ hj
                    w[i] = wi + 2 * eps * (err * hj - reg / ni[i] * wi)
                    h[j] = hj + 2 * eps * (err * wi - reg / nj[j] * hj)
    return w, h
