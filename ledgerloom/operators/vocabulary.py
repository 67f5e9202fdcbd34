"""Enumerations of the back office's data model."""

# Account roles, in the order reports list them.
KNOWN_ROLES = ("CLIENT", "BANKER", "ADMIN")
# Roles that count as staff: they review, approve and reject payments.
STAFF_ROLES = ("BANKER", "ADMIN")
# Payment statuses; every status other than PENDING is terminal.
STATUSES = ("PENDING", "APPROVED", "REJECTED", "COMPLETED", "CANCELLED")
PENDING = "PENDING"
# Audit actions written for payments.
CREATE_PAYMENT = "CREATE_PAYMENT"
BANKER_APPROVED = "BANKER_APPROVED"
BANKER_REJECTED = "BANKER_REJECTED"
PAYMENT_ENTITY = "payment"
# Limits given to new accounts, in cents.
DEFAULT_DAILY_LIMIT_CENTS = 10_000_000
DEFAULT_MONTHLY_LIMIT_CENTS = 100_000_000
# Longest values the schema allows.
MAX_EMAIL_CHARS = 255
MAX_NAME_CHARS = 255
MAX_PHONE_CHARS = 20
MAX_PAYMENT_TYPE_CHARS = 30
