"""Login security rules (rate limits and account lockouts), evaluated over the full audit log."""
