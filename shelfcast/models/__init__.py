"""Models trained on the weekly panel."""
