"""Models for page language detection, parking detection, threat scoring and hosting segmentation."""
