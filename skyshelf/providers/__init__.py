"""Per-provider jobs that turn landed inputs into catalog rows."""
