"""Next-product recommendation and purchase-sequence analytics for subscription exports."""

from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]
