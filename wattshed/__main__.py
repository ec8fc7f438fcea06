from wattshed.cli import main

raise SystemExit(main())
