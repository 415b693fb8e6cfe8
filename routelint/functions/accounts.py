"""SQL expressions for the editor name formats used in jobs, routes and versions."""

from __future__ import annotations

from routelint.config import ACCOUNT_DOMAIN, EDIT_VERSION_PREFIX


def strip_domain(owner: str) -> str:
    r"""Strip the domain prefix: ``SVC\Editor7`` and ``Editor7`` both give ``Editor7``."""
    return rf"IF(contains({owner}, '\\'), split_part({owner}, '\\', 2), {owner})"


def editor_aliases(owner: str) -> tuple[str, str]:
    """Return SQL for an owner's two ``edited_by`` aliases, e.g. ``EDITOR7`` and ``editor7@SVC``."""
    user = strip_domain(owner)
    return f"upper({user})", f"concat(lower({user}), '@{ACCOUNT_DOMAIN}')"


def normalize_editor(edited_by: str) -> str:
    """Normalize an editor alias to its uppercase username without the domain suffix."""
    return f"upper(substring_index({edited_by}, '@', 1))"


def edit_version_name(user: str, job_id: str) -> str:
    """Return SQL for the edit version name of the given user and job."""
    return rf"""concat('"{ACCOUNT_DOMAIN}\\', {user}, '".{EDIT_VERSION_PREFIX}', {job_id})"""
