"""Tables maintained by streaming jobs. Late data is always accepted, so there are no watermarks."""
