"""Cancer registry data cleaning, descriptive studies and survival classification."""
