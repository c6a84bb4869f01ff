"""The wallet fold equals a plain sequential model on random feeds, whatever the partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators import wallet
from tests.builders import T0, account, market

KINDS = ["deposit", "withdraw", "withdraw", "Withdraw", "refund"]
events = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(KINDS), st.one_of(st.none(), st.integers(-500, 20000)),
              st.integers(0, 30)),
    min_size=1, max_size=40,
)


def sequential(opening: dict[int, int], evs):
    bal = dict(opening)
    out = {}
    for eid, (user, kind, cents, minute) in sorted(enumerate(evs), key=lambda e: (e[1][3], e[0])):
        if user not in bal:
            out[eid] = (False, None)
            continue
        ok = cents is not None and cents > 0 and (kind == "deposit" or (kind == "withdraw" and cents <= bal[user]))
        if ok:
            bal[user] += cents if kind == "deposit" else -cents
        out[eid] = (ok, Decimal(bal[user]) / 100)
    return out, bal


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events, parts=st.sampled_from(["1", "3", "16"]))
def test_wallet_matches_sequential(spark, evs, parts):
    opening = {1: 10000, 2: 0}
    m = market(
        spark, accounts=[account(u, str(Decimal(c) / 100)) for u, c in opening.items()],
        wallet_events=[{"event_id": i, "ts": T0 + dt.timedelta(minutes=mi), "user_id": u, "kind": k,
                        "amount": None if c is None else Decimal(c) / 100} for i, (u, k, c, mi) in enumerate(evs)],
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        out, tables = wallet.apply_wallet_events(m)
        got = {r["event_id"]: (r["accepted"], r["balance_after"]) for r in out.collect()}
        final = {r["user_id"]: r["balance"] for r in tables["accounts"].collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want, bal = sequential(opening, evs)
    assert got == want
    assert final == {u: Decimal(c) / 100 for u, c in bal.items()}
    assert all(b >= 0 for b in final.values())
