"""Jobs without a SQL statement, checked against plain-Python versions over the test tables."""

import binascii
import os
import re

import pandas as pd
import pytest

from campusflow.plans import admin
from campusflow.plans.registrations import extract_payment_proofs
from conftest import data_root


def _proofs_by_hand(actions: pd.DataFrame) -> dict:
    out = {}
    for rec in actions.drop_duplicates("id").to_dict("records"):
        s = rec["screenshot_base64"]
        if rec["action"] != "submit" or s is None or not s.startswith("data:image") or "," not in s:
            continue
        header, payload = s.split(",", 1)
        cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", payload)
        try:
            data = binascii.a2b_base64(cleaned, strict_mode=True) if cleaned else b""
        except binascii.Error:
            continue
        out[rec["id"]] = ("jpg" if "jpeg" in header else "png", data)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_proofs_match_python(spark, folder):
    base = os.path.join(data_root(), folder)
    actions = pd.read_parquet(os.path.join(base, "payment_actions.parquet"))
    want = _proofs_by_hand(actions)
    got = {r["action_id"]: (r["extension"], bytes(r["bytes"])) for r in extract_payment_proofs(spark, base).collect()}
    assert got == want
    assert len(got) > 0


def test_merge_accounts_matches_python(spark):
    base = os.path.join(data_root(), "odd")

    def rows(table):
        return [r.asDict() for r in spark.read.parquet(os.path.join(base, f"{table}.parquet")).collect()]

    accounts = {u["email"]: (u["id"], u["role"]) for u in rows("users")}
    profiles = {p["user_id"]: p for p in rows("user_profiles")}
    fill_only = ["upi_id", "bank_account_holder", "bank_name", "bank_account_number", "bank_ifsc"]
    seeds = sorted(rows("account_seeds"), key=lambda r: r["id"])
    for seed in seeds:
        key = accounts.get(seed["email"], (seed["email"],))[0]
        accounts[seed["email"]] = (key, seed["role"])
        held = profiles.setdefault(key, dict(seed))
        held["contact_email"] = seed["contact_email"]
        held.update({c: seed[c] for c in fill_only if held[c] is None})
    shown = ["phone", "college", "city", "verified", "contact_email", *fill_only]
    want = {e: (accounts[e][1], *[profiles[accounts[e][0]][c] for c in shown]) for e in {r["email"] for r in seeds}}
    got = {r["email"]: (r["role"], *[r[c] for c in shown]) for r in admin.merge_accounts(spark, base).collect()}
    assert got == want
