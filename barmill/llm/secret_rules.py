"""Regex rules for detecting secrets."""

from typing import NamedTuple


class SecretRule(NamedTuple):
    """Detection rule for one kind of secret.

    A match of ``pattern`` is reported only if the ``confirm`` regex is found within it. Patterns
    must use syntax common to Python and Java, and must never match the empty string.
    """

    kind: str
    pattern: str
    confirm: str = ""


_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"

# Generic patterns: assignments to sensitive names, AWS access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign", f"(?i){_ASSIGNMENT}{_VALUE}+", f"(?i)^{_ASSIGNMENT}{_VALUE}{{6}}"
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Documented formats for keys, tokens, and credentials in URLs and HTTP headers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"
        r"([\s\S]{0,16384}?-----END [A-Z ]{0,40}-----|[A-Za-z0-9+/=\r\n]*)",
    ),
    SecretRule("temporary_access", r"\bASIA[A-Z0-9]{16}\b", "[0-9]"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("github_fine_token", r"\bgithub_pat_[A-Za-z0-9_]{40,}"),
    SecretRule("gitlab_token", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("slack_webhook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{30,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("google_oauth", r"\bya29\.[A-Za-z0-9_-]{20,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("sendgrid_key", r"\bSG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi_token", r"\bpypi-AgE[A-Za-z0-9_-]{50,}"),
    SecretRule("model_hub_token", r"\bhf_[A-Za-z0-9]{34,}"),
    SecretRule("vault_token", r"\bhvs\.[A-Za-z0-9_-]{24,}"),
    SecretRule("storage_account_key", r"AccountKey=[A-Za-z0-9+/]{40,}={0,2}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer_header", r"(?i)\bbearer [A-Za-z0-9._~+/-]{20,}=*", "[0-9]"),
    SecretRule("basic_header", r"(?i)\bauthorization: basic [A-Za-z0-9+/]{8,}=*"),
    SecretRule("url_credentials", r"://[^\s/:@]{1,256}:[^\s/@]{3,256}@"),
    SecretRule(
        "base64_key", r"[A-Za-z0-9+/]{40,}={0,2}", "^(?=.*[0-9])(?=.*[A-Z])(?=.*[g-z])"
    ),
)

SECRET_RULES = BASE_RULES + FORMAT_RULES
