"""The keyed wide-column table: bulk loads, lookups and its JSON contact documents."""
