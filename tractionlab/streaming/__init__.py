"""Keeping reports current as events arrive: streams and batch refreshes."""
