"""Jobs that train, save and apply models on stored posts or images."""
