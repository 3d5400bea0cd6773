"""Models for price and sell-out prediction, price matrix completion and market segmentation."""
