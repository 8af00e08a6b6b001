"""Review score prediction from text, using supervised learning, self-training and active learning."""
