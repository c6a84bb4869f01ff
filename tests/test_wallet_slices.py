"""A busy wallet split into slices equals the sequential fold, with ample or tight balances."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from marketlens.operators import wallet
from tests.builders import T0, account, market
from tests.test_wallet_properties import sequential


@pytest.mark.parametrize("seed,opening", [(21, 10_000_000), (22, 500), (23, 0)])
def test_sliced_wallet_matches_sequential(spark, seed, opening):
    rng = random.Random(seed)
    evs = []
    for i in range(1500):
        user = 1 if rng.random() < 0.8 else rng.choice([2, 3])
        kind = rng.choice(["deposit", "withdraw", "withdraw", "withdraw", "Withdraw"])
        cents = rng.choice([None, -5, 0, 100, 250, 700, 1500, 4000])
        evs.append((user, kind, cents, rng.randint(0, 900)))
    balances = {1: opening, 2: 1000}
    m = market(
        spark, accounts=[account(u, str(Decimal(c) / 100)) for u, c in balances.items()],
        wallet_events=[{"event_id": i, "ts": T0 + dt.timedelta(minutes=mi), "user_id": u, "kind": k,
                        "amount": None if c is None else Decimal(c) / 100} for i, (u, k, c, mi) in enumerate(evs)]
        + [{"event_id": 7, "ts": T0 + dt.timedelta(minutes=evs[7][3]), "user_id": evs[7][0], "kind": evs[7][1],
            "amount": None if evs[7][2] is None else Decimal(evs[7][2]) / 100}],  # a repeated delivery
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out, tables = wallet.apply_wallet_events(m)
        got = {r["event_id"]: (r["accepted"], r["balance_after"]) for r in out.collect()}
        final = {r["user_id"]: r["balance"] for r in tables["accounts"].collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want, bal = sequential(balances, evs)
    assert got == want
    assert final == {u: Decimal(c) / 100 for u, c in bal.items()}


def test_steps_tell_what_a_slice_makes_of_any_balance():
    rng = random.Random(5)
    for _ in range(60):
        kinds = rng.choices(["deposit", "withdraw", "withdraw"], k=rng.randint(0, 25))
        cents = [rng.randint(1, 60) for _ in kinds]
        start, change = wallet.balance_steps(kinds, cents)
        for opening in range(-70, 700, 3):
            balance = opening
            for kind, amount in zip(kinds, cents, strict=True):
                balance = wallet.wallet_rule(balance, kind, amount)[1]
            assert wallet._balance_after(opening, {"_from": start.tolist(), "_change": change.tolist()}) == balance


def test_short_accounts_take_no_more_jobs(spark, monkeypatch):
    """An account that is short in every slice is never folded slice by slice."""
    calls = []
    chain = wallet.chain_slices
    monkeypatch.setattr(wallet, "chain_slices", lambda *a: chain(*a[:4], lambda unclear: calls.append(unclear) or a[4](unclear)))
    monkeypatch.setattr(wallet, "MOST_STEPS", 10**6)
    m = market(spark, accounts=[account(1, "3.00")], wallet_events=[
        {"event_id": i, "ts": T0 + dt.timedelta(minutes=i), "user_id": 1, "kind": "withdraw" if i % 5 else "deposit", "amount": Decimal(1 + i % 7)}
        for i in range(800)])
    out, _ = wallet.apply_wallet_events(m)
    assert out.where("not accepted").count() > 100 and calls == []
