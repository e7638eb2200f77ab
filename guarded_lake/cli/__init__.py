"""Command-line interface. `main` parses arguments and prints results; the other modules group commands by audience."""
