"""User demand prediction: the likely hour of the week and amount of each user's next charge."""
