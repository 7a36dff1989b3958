"""Models trained on item data to measure how rolls affect game balance."""
