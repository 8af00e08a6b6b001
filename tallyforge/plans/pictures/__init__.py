"""Preprocessing, augmentation and classification of images in ``flowers/SPLIT/CLASS`` directories."""
