"""Risk measures against plain recomputations in Python, on tables with gaps, repeats and nulls."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from creditmart.operators import risk
from creditmart.plans import layers, restatement_jobs, risk_jobs

BUCKETS = ["current", "1-29", "30-59", "60-89", "90+", "unknown", "ended"]


@pytest.fixture(scope="module")
def loans(spark, odd):
    """Rows of each loan by month number."""
    found = defaultdict(dict)
    for r in layers.loan_month_status(spark, odd, highest="due_amt").collect():
        found[r.loan_id][12 * r.snapshot_date.year + r.snapshot_date.month] = r
    return found


def _sum(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_repayment_behaviour(spark, odd, loans):
    expected = {}
    for loan, rows in loans.items():
        for m, row in rows.items():
            year, quarter = ([r for k, r in rows.items() if m - n < k <= m] for n in (12, 3))
            late = [k for k, r in rows.items() if k <= m and (r.dpd or 0) > 0]
            shares = []
            for part in (quarter, year):
                paid, due = _sum(r.paid_amt for r in part), _sum(r.due_amt for r in part)
                shares.append(round(paid / due, 9) if due and paid is not None else None)
            worst = [max((r.dpd for r in part if r.dpd is not None), default=None) for part in (quarter, year)]
            counts = len(year), sum((r.dpd or 0) > 0 for r in year)
            expected[loan, row.snapshot_date] = (*counts, *worst, *shares, m - max(late) if late else None)
    found = risk_jobs.repayment_behaviour_features(spark, odd).collect()
    rounded = lambda v: round(v, 9) if isinstance(v, float) else v
    assert len(found) == len(expected)
    assert {(r[0], r[1]): tuple(map(rounded, r[2:])) for r in found} == expected


def test_forecast_keeps_all_loans(spark, odd, loans):
    last = max(m for rows in loans.values() for m in rows)
    moves = {s: dict.fromkeys(BUCKETS, 0) for s in BUCKETS}
    for rows in loans.values():
        for m in range(last - 12, last):
            if m in rows and m + 1 in rows:
                moves[rows[m].dpd_bucket][rows[m + 1].dpd_bucket] += 1
            elif m in rows and max(rows) == m:
                moves[rows[m].dpd_bucket]["ended"] += 1
    now = {s: sum(last in r and r[last].dpd_bucket == s for r in loans.values()) for s in BUCKETS}
    found = defaultdict(dict)
    for r in risk_jobs.delinquency_forecast(spark, odd).collect():
        assert 12 * r.snapshot_date.year + r.snapshot_date.month == last + r.horizon
        found[r.horizon][r.state] = r.expected_loans
    for ahead in range(13):
        assert found[ahead] == pytest.approx(now) and sum(now.values()) == pytest.approx(sum(last in r for r in loans.values()))
        rate = lambda s, to: moves[s][to] / sum(moves[s].values()) if any(moves[s].values()) else float(s == to)
        now = {to: sum(n * rate(s, to) for s, n in now.items()) for to in BUCKETS}
    empty = layers.loan_month_status(spark, odd).limit(0)
    assert risk.forecast_buckets(empty).count() == 0


def test_survival_curve(spark, odd):
    seen = defaultdict(set)
    for r in layers.silver_loans(spark, odd).where("mob is not null").select("loan_id", "mob", "dpd").collect():
        seen[r.loan_id].add((r.mob, (r.dpd or 0) >= 30))
    ends = [min(((m, True) for m, late in rows if late), default=(max(rows)[0], False)) for rows in seen.values()]
    share, spread, expected = 1.0, 0.0, []
    for mob in sorted({m for rows in seen.values() for m, _ in rows}):
        at_risk, late = sum(m >= mob for m, _ in ends), ends.count((mob, True))
        if at_risk:
            share *= 1 - late / at_risk
            spread += late / (at_risk * (at_risk - late)) if at_risk > late else 0
            expected.append((mob, at_risk, late, ends.count((mob, False)), share, share * math.sqrt(spread) if share else None))
    found = sorted(map(tuple, risk_jobs.loan_survival_curve(spark, odd).collect()))
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4:] for r in found] == [pytest.approx(r[4:]) for r in expected]


def test_expected_losses(spark, odd):
    rows = defaultdict(dict)
    for r in layers.loan_month_status(spark, odd, highest="balance").collect():
        rows[r.loan_id][12 * r.snapshot_date.year + r.snapshot_date.month] = r
    bad = {loan: sorted(m for m, r in own.items() if (r.dpd or 0) >= 90) for loan, own in rows.items()}
    found = [r for r in risk_jobs.expected_credit_losses(spark, odd).collect()]
    assert len(found) == sum(map(len, rows.values()))
    for month in sorted({r.snapshot_date for r in found})[::5]:
        t = 12 * month.year + month.month
        past = range(t - 23, t - 11)
        outcomes = defaultdict(list)
        for loan, own in rows.items():
            for m in past:
                if m in own:
                    outcomes[own[m].dpd_bucket].append(any(m < b <= m + 12 for b in bad[loan]))
        pairs = []
        for loan, own in rows.items():
            if bad[loan] and (first := bad[loan][0]) in past:
                pairs.append((own[first].balance, own[max(m for m in own if m <= first + 12)].balance))
        pairs = [p for p in pairs if None not in p]
        owed = sum(a for a, _ in pairs)
        loss = sum(b for _, b in pairs) / owed if owed else None
        for r in (r for r in found if r.snapshot_date == month):
            own = outcomes[r.dpd_bucket]
            rate = 1.0 if r.dpd_bucket == "90+" else sum(own) / len(own) if own else None
            expected = None if None in (r.balance, rate, loss) else r.balance * rate * loss
            assert (r.default_rate, r.loss_rate, r.expected_loss) == (pytest.approx(rate), pytest.approx(loss), pytest.approx(expected))


def test_ledger_as_known(spark, odd):
    key = lambda r: (r.loan_id, r.snapshot_date)
    silver = layers.silver_loans(spark, odd).collect()
    corrections = restatement_jobs._corrections(spark, odd).withColumn("seconds", F.unix_micros("received_at")).collect()
    found = restatement_jobs.silver_loans_as_known(spark, odd).collect()
    for day in restatement_jobs.REPORT_DAYS:
        end = dt.datetime.combine(day + dt.timedelta(1), dt.time(), dt.timezone.utc).timestamp() * 1e6
        latest = defaultdict(list)
        for r in corrections:
            if r.seconds < end:
                latest[key(r)].append(r)
        kept = sorted(str(tuple(r)) for r in silver if r.snapshot_date <= day and key(r) not in latest)
        own = [r for r in found if r.as_of == day]
        assert sorted(str(tuple(r)[1:]) for r in own if key(r) not in latest) == kept
        corrected = [r for r in own if key(r) in latest]
        assert len(corrected) == len(latest)
        for r in corrected:
            last = max(c.seconds for c in latest[key(r)])
            assert tuple(r)[1:] in [tuple(c)[: len(r) - 1] for c in latest[key(r)] if c.seconds == last]
