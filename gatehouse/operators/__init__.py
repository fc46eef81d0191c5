"""DataFrame-to-DataFrame operators: keyed merge, audits, profiles, previews."""
