"""Models fitted from distributed sufficient statistics: partial least squares and helpers."""
