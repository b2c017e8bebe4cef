"""The log sink: parallel writers that rate-limit rows, count them by change kind and log them."""
