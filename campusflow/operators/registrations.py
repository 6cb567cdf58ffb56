"""Registration intake and manual payment review, decided in bulk.

The application decides one request at a time in arrival order. Here a whole log
of requests is decided at once, with the same outcome each request would have
had in sequence: arrival order becomes an ordering of (ts, id) inside each event or
registration, and state carried from one request to the next becomes a count or a
last-value over that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.ranking import count_before, last_before
from campusflow.functions.tables import stable_id
from campusflow.functions.text import labelled_join, or_fallback, present, rupees_text, strip

# Labels under which the registration form's fields are packed into the notes text.
NOTE_LABELS = (
    ("College", "college"),
    ("City", "city"),
    ("Phone", "phone"),
    ("Year", "year"),
    ("Skills", "skills"),
    ("Note", "note"),
)

OPEN_STATUSES = ("live", "upcoming")
CONFIRMED = ("confirmed", "free_confirmed")




def payment_requests(events: DataFrame, note_prefix: str, fallback_upi: str) -> DataFrame:
    """Per event: payee, fee in rupees and an unencoded ``upi://pay`` link."""
    payee = or_fallback("upi_id", F.lit(fallback_upi))
    amount = rupees_text("registration_fee")
    out = events.select(F.col("id").alias("event_id"), payee.alias("payee"), amount.alias("amount_rupees"), "college", "name")
    url = F.concat(
        F.lit("upi://pay?pa="), F.col("payee"),
        F.lit("&pn="), F.coalesce("college", F.lit("")),
        F.lit("&am="), F.col("amount_rupees"),
        F.lit("&cu=INR&tn=" + note_prefix), F.coalesce(F.substring("name", 1, 20), F.lit("")),
    )
    return out.select("event_id", "payee", "amount_rupees", url.alias("upi_url"))


def _starts_with(prefix: str):
    return lambda part: part.startswith(prefix)


def backfill_notes(regs: DataFrame) -> DataFrame:
    """Recover form fields that older registrations kept only inside their notes.

    A row qualifies when ``reg_phone`` is NULL or ``''`` and ``notes`` is not. Its
    notes split on ``' | '``; the first part starting ``Label: `` fills the matching
    column if that column is NULL. ``filled`` counts the columns filled.
    """
    parts = F.split(F.col("notes"), r" \| ")
    qualifies = ~present("reg_phone") & present("notes")
    targets = [
        ("College", "reg_college"), ("City", "reg_city"), ("Phone", "reg_phone"),
        ("Year", "reg_year"), ("Skills", "reg_skills"), ("Note", "reg_note"),
    ]
    cols, filled = [], []
    for label, column in targets:
        prefix = f"{label}: "
        hit = F.get(F.filter(parts, _starts_with(prefix)), 0)
        found = F.when(qualifies, F.substr(hit, F.lit(len(prefix) + 1)))
        cols.append(F.coalesce(F.col(column), found).alias(column))
        filled.append((F.col(column).isNull() & found.isNotNull()).cast("int"))
    total = filled[0]
    for f in filled[1:]:
        total = total + f
    return regs.select(F.col("id").alias("registration_id"), *cols, total.cast("int").alias("filled"))


AUTOFILL_FIELDS = ("college", "city", "phone", "year", "gender")


def autofill_attempts(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fill empty form fields of each attempt from the student's profile."""
    prof = profiles.select(
        F.col("user_id").alias("student_id"), *[F.col(c).alias(f"p_{c}") for c in AUTOFILL_FIELDS]
    )
    rows = attempts.dropDuplicates(["id"]).join(prof, "student_id", "left")
    cols, counted = [], []
    for c in AUTOFILL_FIELDS:
        use_profile = ~present(c)
        cols.append(F.when(use_profile, F.col(f"p_{c}")).otherwise(F.col(c)).alias(c))
        counted.append((use_profile & F.col(f"p_{c}").isNotNull()).cast("int"))
    total = counted[0]
    for x in counted[1:]:
        total = total + x
    return rows.select(F.col("id").alias("attempt_id"), "student_id", "event_id", "ts", *cols, total.alias("from_profile"))


def admit_registrations(
    attempts: DataFrame,
    events: DataFrame,
    regs: DataFrame,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    seats: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Decide every attempt as the one-at-a-time flow would, in (ts, id) order per event.

    Outcome, first that applies: ``not_found``, ``not_open``, ``full``, ``duplicate``,
    ``accepted``. A candidate is a student's first attempt at an event they are not
    yet registered for. Before any attempt the seats taken are the existing
    registrations plus the candidates strictly before it (each was accepted, or the
    event was already full); the attempt is ``full`` when a capacity exists and those
    reach it, else ``duplicate`` unless it is a candidate. The running count of
    candidates is computed over range partitions, so a popular event is spread over
    several tasks instead of being sorted in one.

    ``seats`` may give the seats taken before (event_id, taken), so that ``regs`` need not be
    counted; they are then only searched for the students who try. ``distinct`` tells that no
    attempt comes twice, so that copies need not be looked for in each step that reads them.

    Returns one row per distinct attempt with its outcome and, for accepted rows, the
    payment status, amount and packed notes, plus the form columns needed to append
    the registration.
    """
    tries = attempts if distinct else attempts.dropDuplicates(["id"])
    ev = events.select(
        F.col("id").alias("event_id"),
        F.col("status").alias("__status"),
        F.col("max_registrations").alias("__cap"),
        F.col("registration_fee").alias("__fee"),
        F.lit(True).alias("__known"),
    )
    rows = tries.join(ev, "event_id", "left")
    is_open = F.coalesce(F.col("__status").isin(*open_statuses), F.lit(False))
    decided = rows.filter(~F.coalesce(F.col("__known"), F.lit(False)) | ~is_open).withColumn(
        "outcome",
        F.when(F.col("__known").isNull(), F.lit("not_found")).otherwise(F.lit("not_open")),
    )

    taken = seats if seats is not None else regs.groupBy("event_id").agg(F.count(F.lit(1)).alias("taken"))
    existing = taken.select("event_id", F.col("taken").alias("__existing"))
    # The seats taken join the events, which are few, so that the attempts are dealt out by event only once.
    open_events = ev.filter(is_open)
    live = tries.join(
        open_events.join(existing, "event_id", "left").withColumn("__existing", F.coalesce("__existing", F.lit(0))), "event_id")
    # A student's first attempt per event, found by aggregation so no pair is sorted whole.
    pair = ["event_id", "student_id"]
    tried = tries.join(open_events, "event_id", "left_semi").groupBy(*pair).agg(F.min(F.struct("ts", "id")).alias("__first"))
    registered = regs.select(*pair).join(tried.select(*pair), pair, "left_semi")
    firsts = (
        tried.join(registered, pair, "left_anti")
        .select(F.col("__first.id").alias("id"), F.lit(True).alias("__candidate"))
    )
    live = live.join(firsts, "id", "left").withColumn("__candidate", F.coalesce("__candidate", F.lit(False)))
    live = count_before(live, "__candidate", ["ts", "id"], ["event_id"], "__before")
    cap = F.col("__cap")
    full = cap.isNotNull() & (cap > 0) & ((F.col("__existing") + F.col("__before")) >= cap)
    live = live.withColumn(
        "outcome",
        F.when(full, F.lit("full"))
        .when(~F.col("__candidate"), F.lit("duplicate"))
        .otherwise(F.lit("accepted")),
    ).drop("__existing", "__before", "__candidate")

    out = decided.unionByName(live)
    accepted = F.col("outcome") == "accepted"
    fee = F.coalesce(F.col("__fee"), F.lit(0)).cast("bigint")
    notes = labelled_join([(label, c) for label, c in NOTE_LABELS])
    return out.select(
        F.col("id").alias("attempt_id"), "event_id", "student_id", "outcome",
        F.when(accepted, F.when(fee == 0, F.lit("free_confirmed")).otherwise(F.lit("pending_payment"))).alias("payment_status"),
        F.when(accepted, fee).alias("payment_amount"),
        F.when(accepted, notes).alias("notes"),
        "ts", "team_name", "team_members", "college", "city", "phone", "year", "skills", "note", "gender",
    )


def accepted_registrations(decisions: DataFrame) -> DataFrame:
    """New registration rows for accepted attempts, in the registrations layout.

    Ids derive from the attempt id, so replaying the same attempts yields the same rows.
    """
    acc = decisions.filter(F.col("outcome") == "accepted")
    return acc.select(
        stable_id("registration", "attempt_id").alias("id"),
        "event_id", "student_id", "team_name", "payment_status", "payment_amount",
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("string").alias("receipt_url"),
        F.col("college").alias("reg_college"), F.col("city").alias("reg_city"),
        F.col("phone").alias("reg_phone"), F.col("year").alias("reg_year"),
        F.col("gender").alias("reg_gender"), F.col("skills").alias("reg_skills"),
        F.col("note").alias("reg_note"), "notes",
        F.array_join("team_members", ",").alias("team_members"),
        F.lit(None).cast("string").alias("utr_number"),
        F.lit(None).cast("string").alias("payment_screenshot"),
        F.lit(None).cast("timestamp").alias("payment_time"),
        F.lit(None).cast("string").alias("approved_by"),
        F.lit(None).cast("timestamp").alias("approved_at"),
        F.lit(None).cast("string").alias("rejection_reason"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )


_B64_PADDED = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def extract_payment_proofs(actions: DataFrame) -> DataFrame:
    """Decode image payloads of payment submissions into bytes and a file extension.

    Characters outside the base64 alphabet are dropped; what remains must be padded
    base64, or the submission gets no proof (it is not blocked).
    """
    subs = actions.dropDuplicates(["id"]).filter(
        (F.col("action") == "submit") & F.coalesce(F.col("screenshot_base64").startswith("data:image"), F.lit(False))
    )
    s = F.col("screenshot_base64")
    comma = F.instr(s, ",")
    header = F.substring_index(s, ",", 1)
    payload = F.regexp_replace(F.substr(s, comma + 1), r"[^A-Za-z0-9+/=]", "")
    rows = subs.filter(comma > 0).select(
        F.col("id").alias("action_id"), "registration_id",
        F.when(header.contains("jpeg"), F.lit("jpg")).otherwise(F.lit("png")).alias("extension"),
        payload.alias("__payload"),
    )
    decoded = rows.filter(F.col("__payload").rlike(_B64_PADDED)).withColumn(
        "bytes", F.unbase64("__payload")
    )
    return decoded.select(
        "action_id", "registration_id", "extension", "bytes",
        F.length("bytes").cast("int").alias("byte_count"),
    )


def proof_key(action_id: str | Column, extension: str | Column) -> Column:
    """Storage key of a payment proof file."""
    a = F.col(action_id) if isinstance(action_id, str) else action_id
    e = F.col(extension) if isinstance(extension, str) else extension
    return F.concat(F.lit("proofs/"), a.cast("string"), F.lit("."), e)


def review_payments(
    regs: DataFrame, actions: DataFrame, events: DataFrame, proofs: DataFrame | None = None
) -> DataFrame:
    """Fold submissions, approvals and rejections into each registration's payment state.

    Approve and reject always apply. A submit needs a non-blank bank reference and a
    status other than confirmed; the status in force is set by the latest decision
    before it (approve blocks, reject allows) or, with none, by the stored status.
    Each audit column is then taken from the last counted action that writes it.
    Returns one row per registration with an eligible action; ``applied`` counts
    the actions that took effect (0 when only refused submissions arrived).
    """
    owner = events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("__owner"))
    reg = regs.select(
        F.col("id").alias("registration_id"), "event_id", F.col("student_id").alias("__student"),
        F.col("payment_status").alias("__status0"),
    ).join(owner, "event_id", "left").drop("event_id")
    # Payloads stay behind: only what decides an action is de-duplicated, sorted and checkpointed.
    acts = actions.filter(F.col("action").isin("submit", "approve", "reject")).select(
        "id", "ts", "registration_id", "actor_id", "action", "utr_number", "reason").dropDuplicates(["id"])
    acts = acts.join(reg, "registration_id", "inner").filter(
        F.when(F.col("action") == "submit", F.col("actor_id") == F.col("__student"))
        .otherwise(F.col("actor_id") == F.col("__owner"))
    ).drop("__student", "__owner")

    decision = F.when(F.col("action") != "submit", F.col("action"))
    utr = strip("utr_number")
    # The decision in force before each action, carried over range partitions so a
    # registration with very many actions is not sorted in one task.
    acts = last_before(acts, decision, ["ts", "id"], ["registration_id"], "__prior")
    unblocked = F.when(F.col("__prior").isNotNull(), F.col("__prior") == "reject").otherwise(
        ~F.coalesce(F.col("__status0").isin(*CONFIRMED), F.lit(False))
    )
    counts = F.when(F.col("action") == "submit", F.coalesce(utr != "", F.lit(False)) & unblocked).otherwise(True)
    acts = acts.withColumn("__counts", counts)

    counted = F.col("__counts")
    is_submit = F.col("action") == "submit"
    key = F.struct("ts", "id")

    def last_of(cond: Column, value: Column) -> Column:
        # The value of the latest counted action matching cond, wrapped so a NULL survives.
        return F.max_by(F.struct(value.alias("v")), F.when(counted & cond, key))

    folded = acts.groupBy("registration_id").agg(
        F.first("__status0").alias("__status0"),
        F.max_by("action", F.when(counted, key)).alias("__last"),
        last_of(is_submit, utr).alias("__utr"),
        last_of(is_submit, F.col("ts")).alias("__ptime"),
        last_of(is_submit, F.col("id")).alias("__submission"),
        last_of(~is_submit, F.when(F.col("action") == "approve", F.col("actor_id"))).alias("__by"),
        last_of(~is_submit, F.col("ts")).alias("__at"),
        last_of(
            ~is_submit,
            F.when(F.col("action") == "reject", F.coalesce("reason", F.lit("Payment not verified"))),
        ).alias("__reason"),
        F.count_if(counted).cast("int").alias("applied"),
    )
    status = (
        F.when(F.col("__last").isNull(), F.col("__status0"))
        .when(F.col("__last") == "submit", F.lit("payment_submitted"))
        .when(F.col("__last") == "approve", F.lit("confirmed"))
        .otherwise(F.lit("rejected"))
    )

    def pick(new: str, old: str) -> Column:
        return F.when(F.col(new).isNotNull(), F.col(f"{new}.v")).otherwise(F.col(old))

    # Proofs and stored values are joined to the few folded rows.
    if proofs is not None:
        keys = proofs.select(F.col("action_id").alias("__action"), proof_key("action_id", "extension").alias("__key"))
        folded = folded.join(keys, F.col("__submission.v") == F.col("__action"), "left")
    else:
        folded = folded.withColumn("__key", F.lit(None).cast("string"))
    folded = folded.withColumn("__proof", F.when(F.col("__submission").isNotNull(), F.struct(F.coalesce("__key", F.lit("")).alias("v"))))
    folded = folded.join(regs.select(
        F.col("id").alias("registration_id"), F.col("utr_number").alias("__utr0"), F.col("payment_time").alias("__ptime0"),
        F.col("approved_by").alias("__by0"), F.col("approved_at").alias("__at0"), F.col("rejection_reason").alias("__reason0"),
        F.col("payment_screenshot").alias("__proof0"),
    ), "registration_id")
    return folded.select(
        "registration_id", status.alias("payment_status"),
        pick("__utr", "__utr0").alias("utr_number"),
        pick("__ptime", "__ptime0").alias("payment_time"),
        pick("__by", "__by0").alias("approved_by"),
        pick("__at", "__at0").alias("approved_at"),
        pick("__reason", "__reason0").alias("rejection_reason"),
        pick("__proof", "__proof0").alias("payment_screenshot"),
        "applied",
    )


def owned_changes(
    requests: DataFrame, actions: DataFrame, events: DataFrame, regs: DataFrame
) -> DataFrame:
    """Split event and payment changes into those by the owning organizer and the rest."""
    ev_owner = events.select(F.col("id").alias("target_id"), F.col("organizer_id").alias("owner"))
    api = requests.filter(
        F.col("kind").isin("event_patch", "event_delete", "boost_request") & F.col("target_id").isNotNull()
    ).join(ev_owner, "target_id", "left").select(
        F.lit("api_requests").alias("source"), F.col("id").alias("change_id"), "actor_id", "owner"
    )
    reg_owner = regs.select(F.col("id").alias("registration_id"), "event_id").join(
        events.select(F.col("id").alias("event_id"), F.col("organizer_id").alias("owner")), "event_id", "inner"
    )
    pay = (
        actions.filter(F.col("action").isin("approve", "reject"))
        .dropDuplicates(["id"])
        .join(reg_owner, "registration_id", "left")
        .select(F.lit("payment_actions").alias("source"), F.col("id").alias("change_id"), "actor_id", "owner")
    )
    both = api.unionByName(pay)
    owned = F.coalesce(F.col("actor_id") == F.col("owner"), F.lit(False))
    return both.select(
        "source", "change_id", F.when(owned, F.lit("owned")).otherwise(F.lit("not_found")).alias("verdict")
    )
