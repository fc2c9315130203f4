"""The datasets, charts and filters of the A&E dashboard."""
