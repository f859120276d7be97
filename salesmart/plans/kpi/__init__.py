"""KPIs, revenue-drop alerts and the release gate."""

__all__ = []
