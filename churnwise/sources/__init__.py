"""Table readers, cleaning, quarantine and sinks."""
