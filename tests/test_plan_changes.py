"""Plan changes between consecutive records of a contract, against a brute-force
pairing, with one contract holding a large share of all records."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from builders import frames, subs, ts
from subfunnel.plans import cohorts


def brute(rows):
    """Counter of (month, from, to) -> [changes, flagged] by sorting each contract."""
    contracts = {}
    for r in rows:
        if r["recurly_subscription_id"] is not None:
            contracts.setdefault(r["recurly_subscription_id"], []).append(r)
    out = Counter()
    flagged = Counter()
    for members in contracts.values():
        # Oldest first: a NULL start counts as latest, ties to the smaller key.
        members.sort(key=lambda r: (r["subscription_start_date"] is None,
                                    r["subscription_start_date"] or dt.datetime.min, r["dim_subscription_key"]))
        for earlier, later in zip(members, members[1:]):
            if earlier["initial_plan"] != later["initial_plan"]:
                start = later["subscription_start_date"]
                month = dt.date(start.year, start.month, 1) if start else None
                k = (month, earlier["initial_plan"], later["initial_plan"])
                out[k] += 1
                flagged[k] += 1 if later["plan_change"] else 0
    return {k: (v, flagged[k]) for k, v in out.items()}


def test_matches_brute_force_with_a_hot_contract(spark):
    plans = ["solo_monthly", "solo_annual", "family_monthly", None]
    rows = []
    # Contract "hot" holds 40% of the records and moves between plans often.
    for i in range(80):
        rows.append(dict(recurly_subscription_id="hot", initial_plan=plans[(i * 7) % 4],
                         subscription_start_date=ts(f"2021-{1 + i % 12:02d}-{1 + i % 27:02d}") if i % 9 else None,
                         plan_change=i % 3 == 0))
    for i in range(100):
        rows.append(dict(recurly_subscription_id=f"c{i % 20}", initial_plan=plans[(i // 20) % 3],
                         subscription_start_date=ts(f"2022-{1 + i % 5:02d}-{1 + i % 20:02d}"),
                         plan_change=i % 2 == 0))
    # Records without a contract id are never paired.
    rows += [dict(recurly_subscription_id=None, initial_plan="solo_annual") for _ in range(20)]
    rows = subs(*rows)
    got = {(r.month, r.from_plan, r.to_plan): (r.changes, r.flagged_plan_change)
           for r in cohorts.contract_plan_changes(frames(spark, subscription_dim=rows)).collect()}
    assert got == brute(rows)
    assert sum(v for v, _ in got.values()) > 0


def test_single_record_contracts_have_no_changes(spark):
    rows = subs(dict(recurly_subscription_id="a"), dict(recurly_subscription_id="b", initial_plan="solo_annual"))
    assert cohorts.contract_plan_changes(frames(spark, subscription_dim=rows)).count() == 0
