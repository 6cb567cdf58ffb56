"""Declared schemas of the twelve raw tables.

Every table is read with one of these schemas and never with an inferred one.
Money is ``bigint`` paise, timestamps are UTC instants and ids are text, except
the ``bigint`` ids of the append-only change tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _texts(*texts: str, **others: T.DataType) -> T.StructType:
    """A struct of text columns, then the others."""
    return _struct(*[(name, _S) for name in texts], *others.items())


USERS = _struct(
    ("id", _S), ("email", _S), ("name", _S), ("avatar_url", _S), ("auth_provider", _S),
    ("external_id", _S), ("role", _S), ("created_at", _TS), ("updated_at", _TS),
)

USER_PROFILES = _struct(
    ("user_id", _S), ("phone", _S), ("college", _S), ("city", _S), ("state", _S), ("year", _S),
    ("gender", _S), ("profile_photo", _S), ("organization", _S), ("contact_email", _S),
    ("college_id_proof", _S), ("github", _S), ("linkedin", _S), ("skills", _S), ("upi_id", _S),
    ("verified", _B), ("bank_account_holder", _S), ("bank_name", _S),
    ("bank_account_number", _S), ("bank_ifsc", _S), ("created_at", _TS), ("updated_at", _TS),
)

CAMPUS_EVENTS = _struct(
    ("id", _S), ("organizer_id", _S), ("name", _S), ("event_type", _S), ("description", _S),
    ("college", _S), ("city", _S), ("state", _S), ("venue", _S), ("mode", _S),
    ("event_date", _TS), ("end_date", _TS), ("duration_hrs", _I), ("registration_deadline", _TS),
    ("registration_status", _S), ("is_visible", _B), ("min_registrations", _I),
    ("max_registrations", _I), ("current_registrations", _I), ("participation_type", _S),
    ("min_team_size", _I), ("max_team_size", _I), ("is_paid", _B), ("registration_fee", _L),
    ("is_boosted", _B), ("boost_expiry", _TS), ("prize_pool", _S), ("prize_1st", _S),
    ("prize_2nd", _S), ("prize_3rd", _S), ("tracks", _S), ("contact_email", _S),
    ("contact_phone", _S), ("website_url", _S), ("special_instructions", _S),
    ("listing_payment_id", _S), ("listing_paid", _B), ("status", _S), ("views", _I),
    ("upi_id", _S), ("devfolio_url", _S), ("created_at", _TS), ("updated_at", _TS),
)

REGISTRATIONS = _struct(
    ("id", _S), ("event_id", _S), ("student_id", _S), ("team_name", _S), ("payment_status", _S),
    ("payment_amount", _L), ("transaction_id", _S), ("receipt_url", _S), ("reg_college", _S),
    ("reg_city", _S), ("reg_phone", _S), ("reg_year", _S), ("reg_gender", _S),
    ("reg_skills", _S), ("reg_note", _S), ("notes", _S), ("team_members", _S),
    ("utr_number", _S), ("payment_screenshot", _S), ("payment_time", _TS), ("approved_by", _S),
    ("approved_at", _TS), ("rejection_reason", _S), ("created_at", _TS), ("updated_at", _TS),
)

TEAM_MEMBERS = _struct(
    ("id", _S), ("registration_id", _S), ("name", _S), ("email", _S), ("college", _S),
    ("created_at", _TS),
)

PAYMENTS = _struct(
    ("id", _S), ("user_id", _S), ("event_id", _S), ("registration_id", _S), ("type", _S),
    ("amount", _L), ("currency", _S), ("transaction_id", _S), ("gateway_order_id", _S),
    ("gateway_payment_id", _S), ("receipt_url", _S), ("status", _S), ("metadata", _S),
    ("created_at", _TS),
)

SETTINGS = _struct(("key", _S), ("value", _S), ("description", _S), ("updated_at", _TS))

ATTEMPTS = _struct(
    ("id", _L), ("ts", _TS), ("event_id", _S), ("student_id", _S), ("team_name", _S),
    ("team_members", T.ArrayType(_S, True)), ("college", _S), ("city", _S), ("phone", _S),
    ("year", _S), ("skills", _S), ("note", _S), ("gender", _S),
)

PAYMENT_ACTIONS = _struct(
    ("id", _L), ("ts", _TS), ("registration_id", _S), ("actor_id", _S), ("action", _S),
    ("utr_number", _S), ("screenshot_base64", _S), ("reason", _S),
)

WEBHOOKS = _struct(("id", _S), ("received_at", _TS), ("body", _S))

VIEW_LOG = _struct(
    ("id", _L), ("ts", _TS), ("event_id", _S), ("viewer_id", _S), ("source", _S),
)

API_REQUESTS = _struct(
    ("id", _L), ("ts", _TS), ("kind", _S), ("actor_id", _S), ("target_id", _S),
    ("body", T.MapType(_S, _S, True)),
)

# Table name to declared schema, in the order the tables are reported.
SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "user_profiles": USER_PROFILES,
    "campus_events": CAMPUS_EVENTS,
    "registrations": REGISTRATIONS,
    "team_members": TEAM_MEMBERS,
    "payments": PAYMENTS,
    "settings": SETTINGS,
    "attempts": ATTEMPTS,
    "payment_actions": PAYMENT_ACTIONS,
    "webhooks": WEBHOOKS,
    "view_log": VIEW_LOG,
    "api_requests": API_REQUESTS,
}

# Tables that only some jobs read; they are no part of snapshots and profiles.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "account_seeds": _struct(
        ("id", _L), ("email", _S), ("name", _S), ("role", _S), ("phone", _S), ("college", _S), ("city", _S),
        ("verified", T.BooleanType()), ("contact_email", _S), ("upi_id", _S), ("bank_account_holder", _S),
        ("bank_name", _S), ("bank_account_number", _S), ("bank_ifsc", _S),
    ),
    "email_logs": _struct(
        ("id", _S), ("to_email", _S), ("subject", _S), ("template", _S), ("status", _S), ("error_message", _S),
        ("registration_id", _S), ("event_id", _S), ("sent_at", _TS), ("created_at", _TS),
    ),
    # The older generation's four tables in one: only the struct that ``source`` names is filled.
    "old_rows": _struct(
        ("id", _S), ("source", _S), ("created_at", _S),
        ("student", _texts("first_name", "last_name", "email", "college", "city", "phone", "github", "linkedin", "skills")),
        ("organizer", _texts("college_name", "email", "city", "state", "phone", "upi_id", verified=_I)),
        ("event", _texts(
            "organizer_id", "name", "type", "description", "college", "city", "state", "venue", "mode", "start_date", "end_date",
            "registration_deadline", "prize_pool", "prize_1st", "prize_2nd", "prize_3rd", "tracks", "contact_email", "contact_phone",
            "website_url", "devfolio_url", "upi_id", "status", duration_hrs=_I, min_team_size=_I, max_team_size=_I,
            max_registrations=_I, registration_fee=_L, views=_I)),
        ("registration", _texts(
            "event_id", "student_id", "team_name", "team_members", "payment_status", "utr_number", "payment_screenshot",
            "payment_time", "approved_by", "approved_at", "rejection_reason", "notes", "reg_college", "reg_city", "reg_phone",
            "reg_year", "reg_skills", "reg_note", payment_amount=_L)),
    ),
}

# Columns that the current schema requires to be filled, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("auth_provider", "created_at", "email", "id", "name", "role", "updated_at"),
    "user_profiles": ("created_at", "updated_at", "user_id", "verified"),
    "campus_events": (
        "city", "college", "created_at", "current_registrations", "event_date", "event_type",
        "id", "is_boosted", "is_paid", "is_visible", "max_registrations", "name",
        "organizer_id", "participation_type", "registration_fee", "registration_status",
        "status", "updated_at", "views",
    ),
    "registrations": ("created_at", "event_id", "id", "payment_status", "student_id", "updated_at"),
    "team_members": ("created_at", "email", "id", "name", "registration_id"),
    "payments": ("amount", "created_at", "id", "status", "type", "user_id"),
}
