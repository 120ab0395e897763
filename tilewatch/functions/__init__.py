"""Column functions: geometry, bounding boxes, queue envelopes and notices."""
