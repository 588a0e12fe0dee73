"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pricehouse.session import stored

__all__ = ["stored"]
