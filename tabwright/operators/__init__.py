"""Composable DataFrame operators with explicit null, tie and order rules."""
